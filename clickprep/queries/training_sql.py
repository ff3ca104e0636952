"""What the training-set queries return, in DuckDB SQL."""

from clickprep.queries.shared_sql import (
    COUNT_AGGS,
    LABELED_CTES,
    REFINED_CTES,
    STRICTLY_LABELED_CTES,
    TRAINING_CTES,
    md5_bucket,
    build_refined_ctes,
)


def _rewrite_for_raw_log(statement: str, labeled: str = LABELED_CTES) -> str:
    """A statement over the labeled history, applied to the newly labeled raw log instead."""
    return (
        f"WITH {labeled}, labeled_history AS (FROM labeled) SELECT * FROM ({statement})"
    )


_ENCODED_COLUMNS = [
    "media_cate_info",
    "script_tp_code",
    "month_cate",
    "week",
    "stats_hh",
    "minute_bins",
    "pltfom_tp_code",
]
_ENCODED_VALUES = f"[{', '.join(f'{name}::VARCHAR' for name in _ENCODED_COLUMNS)}]"

_FUNNEL_STAGES = [
    "labeled",
    "targeted",
    "with_media",
    "with_advertiser",
    "frequent",
    "complete",
]
_FUNNEL_STAGE_ROWS = " UNION ALL ".join(
    f"SELECT stats_dttm, '{stage}' AS stage, click_yn FROM {stage}"
    for stage in _FUNNEL_STAGES
)

REFINED_ROWS = f"WITH {REFINED_CTES} SELECT * FROM refined"

STRICTLY_REFINED_ROWS = _rewrite_for_raw_log(
    f"WITH {build_refined_ctes('stats_minute // 10')} SELECT * FROM refined",
    STRICTLY_LABELED_CTES,
)

TRAINING_ROWS = f"WITH {TRAINING_CTES} SELECT * FROM training"

TRAINING_ROWS_OF_RAW_LOG = _rewrite_for_raw_log(TRAINING_ROWS)

# Sums of doubles depend on their order, so these agree only closely.
FEATURE_SUMS_PER_HOUR = f"""
WITH {TRAINING_CTES},
cells AS (
    SELECT printf('%08d%02d', stats_dttm, stats_hh) AS hour_key, label,
           unnest(range(284)) AS feature_index, unnest(features) AS x
    FROM training
),
summed AS (
    SELECT hour_key, feature_index, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
           sum(x) AS total, coalesce(sum(x) FILTER (label = 1), 0) AS positive_total
    FROM cells GROUP BY ALL
)
SELECT hour_key, row_count, positives, list(total ORDER BY feature_index) AS feature_sums,
       list(positive_total ORDER BY feature_index) AS positive_feature_sums
FROM summed GROUP BY ALL
"""

TRAINING_ROWS_BOTH_VERSIONS = f"""
WITH {TRAINING_CTES}
SELECT 'ver_01' AS version, * FROM training
UNION ALL
SELECT 'ver_02', stats_dttm, stats_hh,
       features[:281]
           || [(v = {md5_bucket("browser_code", 20)})::DOUBLE FOR v IN range(20)]
           || [(v = {md5_bucket("os_code", 15)})::DOUBLE FOR v IN range(15)]
           || features[282:],
       click_yn
FROM encoded WHERE stats_hh >= 9
"""

VOCABULARY = f"""
WITH {REFINED_CTES},
stacked AS (
    SELECT unnest({_ENCODED_COLUMNS}) AS column_name, unnest({_ENCODED_VALUES}) AS category FROM refined
)
SELECT column_name, category,
       (row_number() OVER (
           PARTITION BY column_name
           ORDER BY if(column_name IN ('month_cate', 'stats_hh', 'minute_bins'),
                       lpad(category, 9, '0'), category)
       ) - 1)::INT AS category_index,
       count(*) AS row_count
FROM stacked GROUP BY column_name, category
"""

VOCABULARY_ENCODED_ROWS = f"""
WITH entries AS (
    SELECT list_position({_ENCODED_COLUMNS}, column_name) AS block, category, category_index
    FROM ({VOCABULARY})
),
listed AS (
    SELECT *, {_ENCODED_VALUES} AS own,
           (SELECT coalesce(list(entries ORDER BY block, category_index), []) FROM entries) AS known
    FROM ({_rewrite_for_raw_log(REFINED_ROWS)})
)
SELECT stats_dttm, stats_hh, media_script_no, adver_id, click_yn,
       [(own[entry.block] = entry.category)::DOUBLE FOR entry IN known] AS encoded,
       (7 - coalesce(list_sum(encoded), 0))::INT AS unknown_values
FROM listed
"""

TRAINING_FUNNEL = f"""
WITH {REFINED_CTES},
labeled AS (FROM labeled_history),
counted AS (SELECT stats_dttm, stage, {COUNT_AGGS} FROM ({_FUNNEL_STAGE_ROWS}) GROUP BY ALL),
expected AS (
    SELECT stats_dttm, unnest({_FUNNEL_STAGES}) AS stage
    FROM (SELECT DISTINCT stats_dttm FROM labeled_history)
)
SELECT stats_dttm, stage, coalesce(row_count, 0) AS row_count, coalesce(positives, 0) AS positives
FROM expected LEFT JOIN counted USING (stats_dttm, stage)
"""

HOURLY_ENVIRONMENTS = """
SELECT stats_dttm, stats_hh, pltfom_tp_code, browser_code, os_code, count(*) AS row_count
FROM labeled_history
WHERE advrts_tp_code = 'AD'
  AND pltfom_tp_code IS NOT NULL AND browser_code IS NOT NULL AND os_code IS NOT NULL
GROUP BY ALL
"""

RARE_ENVIRONMENTS = f"""
SELECT pltfom_tp_code, browser_code, os_code, sum(n)::BIGINT AS row_count, count(*) AS hours_seen,
       count(*) FILTER (n < 10) AS rare_hours, sum(if(n < 10, n, 0))::BIGINT AS rare_rows
FROM (SELECT * RENAME (row_count AS n) FROM ({HOURLY_ENVIRONMENTS})) GROUP BY ALL
"""

HASH_COLLISIONS = f"""
WITH {REFINED_CTES},
blocks(column_name, size) AS (
    VALUES ('media_cate_info', 20), ('script_tp_code', 25), ('adver_media_hash_key', 100),
           ('ctgr_seq_2', 100), ('browser_code', 20), ('os_code', 15)
),
stacked AS (
    SELECT column_name, category FROM refined UNPIVOT (category FOR column_name IN (
        media_cate_info, script_tp_code, adver_media_hash_key, ctgr_seq_2, browser_code, os_code
    ))
),
placed AS (
    SELECT column_name, category, {md5_bucket("category", "size")} AS bucket, count(*) AS n
    FROM stacked JOIN blocks USING (column_name) GROUP BY ALL
)
SELECT column_name, bucket, count(category) AS distinct_values,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       first(category ORDER BY n DESC, category) AS top_value
FROM (SELECT column_name, unnest(range(size))::INT AS bucket FROM blocks)
LEFT JOIN placed USING (column_name, bucket) GROUP BY ALL
"""

FEATURE_PROFILE = f"""
WITH {TRAINING_CTES},
cells AS (
    SELECT label, unnest(range(284))::INT AS feature_index, unnest(features) AS x FROM training
)
SELECT label, feature_index, count(*) AS row_count, count(*) FILTER (x <> 0) AS nonzero_count,
       avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
FROM cells GROUP BY ALL
"""
