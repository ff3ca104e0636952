"""Expected results of the report queries, as DuckDB SQL."""

from clickprep.queries.dimensions_sql import ANCESTRY_CTES
from clickprep.queries.shared_sql import (
    ADVERTISERS_CTES,
    COUNT_AGGS,
    COUNT_AND_RATE_AGGS,
    EVENTS_CTES,
    GEOMETRY_CTES,
    MINUTE_BIN_EXPR,
    MONTH_PHASE_EXPR,
    PRODUCTS_CTE,
    WEEKDAY_EXPR,
    build_geolocation_ctes,
)

DATE_BOUNDS = f"""
WITH {EVENTS_CTES}
SELECT 'ad_log' AS source, min(stats_dttm) AS first_day, max(stats_dttm) AS last_day FROM timed
UNION ALL SELECT 'hourly_stats', min(stats_dttm), max(stats_dttm) FROM hourly_stats
"""

BILLING_RECONCILIATION = f"""
WITH {EVENTS_CTES},
entries AS (
    SELECT stats_dttm, media_script_no, true AS logged,
           (log_type = 'V')::INT AS seen, (log_type = 'C')::INT AS clicked
    FROM usable
    UNION ALL
    SELECT stats_dttm, media_script_no::VARCHAR, false, tot_eprs_cnt, click_cnt FROM hourly_stats
)
SELECT stats_dttm, media_script_no,
       sum(if(logged, seen, 0))::BIGINT AS log_views,
       sum(if(logged, clicked, 0))::BIGINT AS log_clicks,
       sum(if(logged, 0, seen))::BIGINT AS billed_views,
       sum(if(logged, 0, clicked))::BIGINT AS billed_clicks,
       CASE WHEN bool_and(logged) THEN 'log_only' WHEN NOT bool_or(logged) THEN 'stats_only'
            WHEN log_views = billed_views AND log_clicks = billed_clicks THEN 'equal'
            ELSE 'differs' END AS status
FROM entries GROUP BY stats_dttm, media_script_no
"""

GEOLOCATED_IPS = f"""
WITH {build_geolocation_ctes("ad_log")}
SELECT located.*, count(*) AS event_count FROM ad_log JOIN located USING (remote_ip) GROUP BY ALL
"""

# Exact distinct counts, which the reach report approximates.
EXACT_CAMPAIGN_REACH = f"""
WITH {EVENTS_CTES}
SELECT site_code, coalesce(stats_dttm, 0) AS stats_dttm, count(*) AS view_count,
       count(DISTINCT remote_ip) AS addresses
FROM views GROUP BY GROUPING SETS ((site_code, views.stats_dttm), (site_code))
"""

HOT_IPS = f"""
WITH {EVENTS_CTES},
totals AS (SELECT log_type, count(*) AS total_events FROM usable GROUP BY ALL)
SELECT log_type, remote_ip, count(*) AS event_count, total_events
FROM usable JOIN totals USING (log_type) GROUP BY ALL HAVING event_count * 500 >= total_events
"""

CLICK_RATE_BY_ADVERTISER_CATEGORY = f"""
WITH {ADVERTISERS_CTES}
SELECT (3 - bit_count(grouping(ctgr_seq_1, ctgr_seq_2, ctgr_seq_3)))::INT AS depth,
       ctgr_seq_1, ctgr_seq_2, ctgr_seq_3, count(DISTINCT adver_id) AS advertisers,
       {COUNT_AND_RATE_AGGS}
FROM labeled_history JOIN advertisers USING (adver_id)
GROUP BY ROLLUP (ctgr_seq_1, ctgr_seq_2, ctgr_seq_3) HAVING count(*) > 0
"""

SUBTREE_CLICKS = f"""
WITH RECURSIVE {ANCESTRY_CTES},
members AS (SELECT DISTINCT user_id, ancestor_seq FROM advertiser_links JOIN walks USING (ctgr_seq))
SELECT ctgr_seq, ctgr_nm, count(DISTINCT user_id) AS advertisers, count(click_yn) AS row_count,
       count(*) FILTER (click_yn = 1) AS positives
FROM category_tree
LEFT JOIN members ON ancestor_seq = ctgr_seq
LEFT JOIN labeled_history ON adver_id = user_id
GROUP BY ALL
"""

CLICK_RATE_BY_MEDIA_SIZE = f"""
WITH {GEOMETRY_CTES},
shown AS (SELECT * FROM labeled_history JOIN sized_slots USING (media_script_no)),
per_size AS (
    SELECT media_cate_info, width, height, count(DISTINCT media_script_no) AS slots,
           {COUNT_AND_RATE_AGGS}
    FROM shown GROUP BY media_cate_info, width, height
),
per_category AS (SELECT media_cate_info, avg(click_yn) AS usual_rate FROM shown GROUP BY ALL)
SELECT per_size.*, click_rate / nullif(usual_rate, 0) AS lift
FROM per_size JOIN per_category USING (media_cate_info)
"""

CLICK_RATE_BY_CALENDAR = f"""
WITH stacked AS (
    SELECT unnest(['month_cate', 'week', 'stats_hh', 'minute_bins']) AS feature,
           unnest([
               ({MONTH_PHASE_EXPR})::VARCHAR, {WEEKDAY_EXPR}, stats_hh::VARCHAR,
               coalesce(({MINUTE_BIN_EXPR})::VARCHAR, 'none')
           ]) AS category,
           click_yn
    FROM labeled_history
)
SELECT feature, category, {COUNT_AND_RATE_AGGS} FROM stacked GROUP BY feature, category
"""

CLICK_RATE_BY_KEYWORD = f"""
SELECT kwrd_seq,
       (SELECT min(code_val) FROM code_dictionary
        WHERE code_tp_id = 'KEYWORD' AND code_id = kwrd_seq) AS kwrd_nm,
       count(DISTINCT site_code) AS campaigns, {COUNT_AND_RATE_AGGS}
FROM labeled_history WHERE kwrd_seq <> '' GROUP BY kwrd_seq
"""

CLICK_RATE_BY_REGION = f"""
WITH {build_geolocation_ctes("labeled_history")}
SELECT stats_dttm, region, count(DISTINCT ip_number) AS addresses, {COUNT_AND_RATE_AGGS}
FROM labeled_history JOIN located USING (remote_ip) GROUP BY stats_dttm, region
"""

TOP_PRODUCTS = f"""
WITH {PRODUCTS_CTE},
shown AS (
    SELECT adver_id, pcode, {COUNT_AND_RATE_AGGS} FROM labeled_history WHERE pcode <> ''
    GROUP BY adver_id, pcode
),
listed AS (
    SELECT first_cate, adver_id, pcode, min(price) AS min_price FROM products
    WHERE first_cate IS NOT NULL GROUP BY ALL
)
SELECT first_cate,
       row_number() OVER (
           PARTITION BY first_cate ORDER BY positives DESC, row_count, adver_id, pcode
       )::INT AS product_rank,
       adver_id, pcode, min_price, row_count, positives, click_rate
FROM shown JOIN listed USING (adver_id, pcode) WHERE positives > 0 QUALIFY product_rank <= 10
"""

UNITS_OF_WORK = """
SELECT 'advertiser' AS kind, NULL::INT AS stats_dttm, adver_id AS key_value FROM product_links
UNION SELECT 'slot', stats_dttm, media_script_no FROM labeled_history
"""

DIMENSION_MISMATCHES = f"""
WITH {PRODUCTS_CTE}, {ADVERTISERS_CTES}, {GEOMETRY_CTES},
wanted(dimension, key_value, pcode, row_count, positives) AS (
    SELECT 'media', media_script_no, '', {COUNT_AGGS} FROM labeled_history GROUP BY ALL
    UNION ALL SELECT 'advertiser', adver_id, '', {COUNT_AGGS} FROM labeled_history GROUP BY ALL
    UNION ALL SELECT 'product', adver_id, pcode, {COUNT_AGGS} FROM labeled_history
    WHERE pcode <> '' GROUP BY ALL
),
offered(dimension, key_value, pcode) AS (
    SELECT 'media', media_script_no, '' FROM sized_slots
    UNION ALL SELECT 'advertiser', adver_id, '' FROM advertisers
    UNION ALL SELECT 'product', adver_id, pcode FROM products
)
SELECT dimension, key_value, pcode, count(offered.dimension) AS match_count,
       row_count AS log_rows, positives
FROM wanted LEFT JOIN offered USING (dimension, key_value, pcode)
GROUP BY ALL HAVING match_count <> 1
"""

MISSING_HOURS = f"""
WITH {EVENTS_CTES},
held AS (
    SELECT DISTINCT date_trunc('hour', timezone('Asia/Seoul', log_dttm)) AS hour_start
    FROM labeled_history
),
expected AS (
    SELECT unnest(range(min(hour_start)::DATE, max(hour_start)::DATE + 1, INTERVAL 1 HOUR))
        AS hour_start
    FROM held
),
missing AS (
    SELECT hour_start, hour_start - row_number() OVER (ORDER BY hour_start) * INTERVAL 1 HOUR AS run
    FROM expected ANTI JOIN held USING (hour_start)
)
SELECT strftime(min(hour_start), '%Y%m%d%H') AS first_hour,
       strftime(max(hour_start), '%Y%m%d%H') AS last_hour,
       count(DISTINCT hour_start)::INT AS hour_count, count(created_date) AS raw_events
FROM missing LEFT JOIN timed USING (hour_start) GROUP BY run
"""
