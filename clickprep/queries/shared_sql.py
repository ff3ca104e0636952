"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries are deliberately naive, joining individual events and building dense vectors, so that
they share no optimizations with the Spark code they validate. Timestamps are returned in UTC.
"""

from clickprep import schemas

VIEW_COLUMNS = schemas.drop_fields(
    schemas.LABELED_LOG, "random_sample", "click_yn", "batch_dttm"
).names

COUNT_AGGS = "count(*) AS row_count, count(*) FILTER (click_yn = 1) AS positives"
COUNT_AND_RATE_AGGS = f"{COUNT_AGGS}, positives / row_count AS click_rate"

CLEAN_IP_EXPR = "regexp_extract(remote_ip, '(?s)[0-9]+.[0-9]+.[0-9]+.[0-9]+')"


def select_as_utc(*columns: str) -> str:
    return ", ".join(f"timezone('UTC', {column}) AS {column}" for column in columns)


def md5_bucket(expr: str, num_buckets: int | str) -> str:
    high, low = (
        f"('0x' || substr(md5({expr}), {start}, 16))::UBIGINT::UHUGEINT"
        for start in (1, 17)
    )
    return f"((({high} << 64::UHUGEINT) + {low}) % {num_buckets}::UHUGEINT)::INT"


EVENTS_CTES = r"""
timed AS (
    SELECT *, timezone('Asia/Seoul', created_date) AS local_time,
           date_trunc('hour', local_time) AS hour_start,
           strftime(local_time, '%Y%m%d')::INT AS stats_dttm, hour(local_time)::INT AS stats_hh
    FROM ad_log
),
usable AS (
    SELECT log_type, hour_start, created_date AS log_dttm, stats_dttm, stats_hh,
           minute(local_time)::INT AS stats_minute,
           inventory_id AS media_script_no, ad_campaign AS site_code, adver_id, remote_ip,
           CASE WHEN ad_product IN ('mba', 'nor', 'banner', 'mbw') THEN '01'
                WHEN ad_product IN ('sky', 'mbb', 'sky_m') THEN '02'
                WHEN ad_product IN ('ico', 'ico_m') THEN '03'
                WHEN ad_product = 'scn' THEN '04'
                WHEN ad_product IN ('nct', 'mct') THEN '05'
                WHEN ad_product IN ('pnt', 'mnt') THEN '07'
                ELSE 'null' END AS advrts_prdt_code,
           ad_type AS advrts_tp_code,
           CASE WHEN platform IN ('web', 'w', 'W') THEN '01'
                WHEN platform IN ('mobile', 'm', 'M') THEN '02'
                ELSE 'null' END AS pltfom_tp_code,
           product_code AS pcode,
           regexp_extract(browser, '"code":\s*("(?:[^"\\]|\\.)*"|[^,}]*)', 1) AS browser_code,
           freq_log AS freqlog, t_time, kwrd_seq, gender, age, os_code, frame_combi_key
    FROM timed
    WHERE '' NOT IN (inventory_id, ad_campaign, remote_ip)
      AND (log_type = 'C' OR log_type = 'V' AND ad_type <> '')
),
views AS (SELECT * FROM usable WHERE log_type = 'V'),
clicks AS (SELECT * FROM usable WHERE log_type = 'C')"""

MATCH_KEY_CONDITION = (
    "v.media_script_no = c.media_script_no AND v.site_code = c.site_code "
    "AND v.remote_ip = c.remote_ip"
)
CLICK_MATCH_CONDITION = (
    f"{MATCH_KEY_CONDITION} AND date_diff('hour', v.hour_start, c.hour_start) IN (0, 1)"
)

# `labeled` limits `pairs` to the default row budget, before downsampling to 500,000 rows per hour.
_BUDGET_CTES = """
active AS (
    SELECT stats_dttm, stats_hh, media_script_no, count(*) AS click_count
    FROM clicks GROUP BY ALL HAVING count(*) >= 5
),
slot_rows AS (
    SELECT stats_dttm, stats_hh, media_script_no, click_count, count(click_yn) AS joined_rows
    FROM active LEFT JOIN pairs USING (stats_dttm, stats_hh, media_script_no) GROUP BY ALL
),
queued AS (
    SELECT *, (sum(joined_rows) OVER (
        PARTITION BY stats_dttm, stats_hh ORDER BY click_count DESC, media_script_no
    ) - joined_rows)::BIGINT AS rows_before
    FROM slot_rows
),
labeled AS (
    SELECT pairs.* FROM pairs JOIN queued USING (stats_dttm, stats_hh, media_script_no)
    WHERE rows_before < 2000000
)"""

LABELED_CTES = f"""{EVENTS_CTES},
pairs AS (
    SELECT v.*, c.log_dttm AS click_dttm, (c.log_dttm IS NOT NULL)::INT AS click_yn
    FROM views v LEFT JOIN clicks c ON {CLICK_MATCH_CONDITION}
), {_BUDGET_CTES}"""

STRICTLY_LABELED_CTES = f"""{EVENTS_CTES},
pairs AS (
    SELECT * REPLACE (
               if(browser_code LIKE '"%"', browser_code[2:-2], browser_code) AS browser_code
           ),
           EXISTS (FROM clicks c WHERE {CLICK_MATCH_CONDITION} AND c.log_dttm >= v.log_dttm)::INT AS click_yn
    FROM views v
), {_BUDGET_CTES}"""

PRODUCTS_CTE = """
products AS (
    SELECT l.adver_id, s.pcode, l.adver_cate_no::VARCHAR AS product_cate_no,
           first_cate, second_cate, third_cate, pnm, price
    FROM product_links l
    JOIN standard_categories c ON c.cate_no = l.adver_cate_no
    JOIN shop_products s ON s.userid = l.adver_id AND s.pcode IS NOT DISTINCT FROM l.product_code
)"""

ADVERTISERS_CTES = """
trade AS (SELECT * FROM category_tree WHERE user_tp_code = '01'),
paths AS (
    SELECT leaf.ctgr_seq AS node_3, leaf.ctgr_seq_new AS ctgr_seq_3, leaf.ctgr_nm AS ctgr_nm_3,
           mid.ctgr_seq AS node_2, mid.ctgr_seq_new AS ctgr_seq_2, mid.ctgr_nm AS ctgr_nm_2,
           top.ctgr_seq AS node_1, top.ctgr_seq_new AS ctgr_seq_1, top.ctgr_nm AS ctgr_nm_1
    FROM trade leaf
    JOIN trade mid ON mid.ctgr_seq_new = leaf.hirnk_ctgr_seq
    JOIN trade top ON top.ctgr_seq_new = mid.hirnk_ctgr_seq
    WHERE leaf.ctgr_dept = 3 AND mid.ctgr_dept = 2 AND top.ctgr_dept = 1
),
advertisers AS (
    SELECT user_id AS adver_id,
           p.ctgr_seq_3::VARCHAR AS ctgr_seq_3, ctgr_nm_3,
           p.ctgr_seq_2::VARCHAR AS ctgr_seq_2, ctgr_nm_2,
           p.ctgr_seq_1::VARCHAR AS ctgr_seq_1, ctgr_nm_1
    FROM advertiser_links l JOIN paths p ON p.node_3 = l.ctgr_seq
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY p.ctgr_seq_3 NULLS LAST, node_3, node_2, node_1
    ) = 1
)"""

GEOMETRY_CTES = """
media AS (
    SELECT slot_no::VARCHAR AS media_script_no, site_no::VARCHAR AS mediasite_no,
           slot.userid AS media_id, script_tp_code, media_size_code, product_type AS ending_type,
           m_bacon_yn, advrts_stle_tp_code, scate::VARCHAR AS media_cate_info,
           ctgr_nm AS media_cate_name
    FROM ad_slots slot
    JOIN media_sites ON site_no = slot.mediasite_no AND scate BETWEEN 1 AND 17
    JOIN category_tree ON ctgr_sort_no = scate
    JOIN slot_params ON par_seq = slot_no AND par_evlt_tp_code = '04'
),
sizes AS (
    SELECT code_id, trim(split_part(code_val, '_', 1), ' ') AS across,
           trim(split_part(code_val, '_', 2), ' ') AS down,
           CASE WHEN regexp_full_match(across, '[0-9]{1,9}') THEN across::INT END AS width,
           CASE WHEN regexp_full_match(down, '[0-9]{1,9}') THEN down::INT END AS height
    FROM code_dictionary WHERE code_tp_id = 'MEDIA_SIZE_CODE' AND code_id NOT IN ('16', '99')
),
sized_slots AS (
    SELECT media.*, width, height, width / nullif(height, 0) AS size_ratio
    FROM media JOIN sizes ON code_id = media_size_code
)"""

WEEKDAY_EXPR = "strftime(strptime(stats_dttm::VARCHAR, '%Y%m%d'), '%a')"
MONTH_PHASE_EXPR = "CASE WHEN stats_dttm % 100 <= 9 THEN 1 WHEN stats_dttm % 100 <= 20 THEN 3 ELSE 2 END"
MINUTE_BIN_EXPR = (
    "CASE WHEN stats_minute BETWEEN 0 AND 58 THEN (stats_minute + 1) // 10 END"
)


def build_refined_ctes(minute_bin_expr: str) -> str:
    """Build the ``refined`` CTE (model inputs from ``labeled_history``) and its intermediate CTEs."""
    return f"""{ADVERTISERS_CTES}, {GEOMETRY_CTES},
targeted AS (SELECT * FROM labeled_history WHERE advrts_tp_code = 'AD'),
with_media AS (SELECT * FROM targeted JOIN sized_slots USING (media_script_no)),
with_advertiser AS (SELECT * FROM with_media JOIN advertisers USING (adver_id)),
frequent AS (
    SELECT * FROM with_advertiser
    WHERE pltfom_tp_code IS NOT NULL AND browser_code IS NOT NULL AND os_code IS NOT NULL
    QUALIFY count(*) OVER (
        PARTITION BY stats_dttm, stats_hh, pltfom_tp_code, browser_code, os_code
    ) >= 10
),
complete AS (
    SELECT * FROM frequent
    WHERE {minute_bin_expr} IS NOT NULL
      AND COLUMNS({[*schemas.MEDIA.names, "size_ratio", "advrts_prdt_code", "ctgr_seq_3"]})
          IS NOT NULL
),
refined AS (
    SELECT stats_dttm, stats_hh, stats_minute,
           {WEEKDAY_EXPR} AS week, {MONTH_PHASE_EXPR} AS month_cate, {minute_bin_expr} AS minute_bins,
           media_script_no, adver_id, pltfom_tp_code,
           if(browser_code = '', 'vacant', browser_code) AS browser_code,
           if(os_code = '', 'vacant', os_code) AS os_code,
           media_cate_info, if(script_tp_code = '14', '03', script_tp_code) AS script_tp_code,
           adver_id || '_' || mediasite_no AS adver_media_hash_key, ctgr_seq_2,
           width / 1000 AS width, height / 1000 AS height, size_ratio, click_yn
    FROM complete
)"""


REFINED_CTES = build_refined_ctes(MINUTE_BIN_EXPR)

TRAINING_CTES = f"""{REFINED_CTES},
bucketed AS (
    SELECT *, {md5_bucket("media_cate_info", 20)} AS site_bucket,
           {md5_bucket("script_tp_code", 25)} AS script_bucket,
           {md5_bucket("adver_media_hash_key", 100)} AS cross_bucket,
           {md5_bucket("ctgr_seq_2", 100)} AS trade_bucket
    FROM refined
),
encoded AS (
    SELECT *,
           flatten([
               [v = month_cate FOR v IN [1, 2, 3]],
               [v = week FOR v IN ['Fri', 'Mon', 'Sat', 'Sun', 'Thu', 'Tue', 'Wed']],
               [v = stats_hh FOR v IN range(24)],
               [v = pltfom_tp_code FOR v IN ['01', '02']],
               [v = site_bucket FOR v IN range(20)],
               [v = script_bucket FOR v IN range(25)],
               [v = cross_bucket FOR v IN range(100)],
               [v = trade_bucket FOR v IN range(100)]
           ])::DOUBLE[] || [width, height, size_ratio] AS features
    FROM bucketed
),
training AS (SELECT stats_dttm, stats_hh, features, click_yn AS label FROM encoded)"""


def _build_ip_number_expr(ip_expr: str) -> str:
    octets = f"string_split({ip_expr}, '.')::BIGINT[]"
    return rf"""CASE WHEN regexp_full_match({ip_expr}, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}') THEN
        CASE WHEN list_max({octets}) <= 255 THEN list_reduce({octets}, lambda a, b: a * 256 + b) END
    END"""


def build_geolocation_ctes(table: str) -> str:
    """Build the ``located`` CTE, mapping each distinct IP to its cleaned form, integer value and region."""
    return f"""
ranges AS (
    SELECT {_build_ip_number_expr("split_part(code_id, '-', 1)")} AS lowest,
           {_build_ip_number_expr("split_part(code_id, '-', 2)")} AS highest, code_val
    FROM code_dictionary
    WHERE code_tp_id = 'IP_RANGE' AND code_val IS NOT NULL AND len(string_split(code_id, '-')) = 2
),
cleaned AS (SELECT DISTINCT remote_ip, {CLEAN_IP_EXPR} AS clean_ip FROM {table}),
numbered AS (SELECT *, {_build_ip_number_expr("clean_ip")} AS ip_number FROM cleaned),
located AS (
    SELECT remote_ip, clean_ip, ip_number,
           first(code_val ORDER BY highest - lowest, code_val) AS region
    FROM numbered LEFT JOIN ranges ON ip_number BETWEEN lowest AND highest GROUP BY ALL
)"""
