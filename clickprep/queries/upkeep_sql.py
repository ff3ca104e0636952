"""DuckDB reference SQL for the archive, validation, migration, repair and retention queries."""

from clickprep.queries.shared_sql import CLEAN_IP_EXPR, EVENTS_CTES, select_as_utc

ARCHIVED_EVENTS = f"""
WITH {EVENTS_CTES}
SELECT * EXCLUDE (local_time, hour_start, stats_hh) REPLACE ({select_as_utc("created_date")}) FROM timed
"""

VERDICT_COUNTS = f"""
WITH {EVENTS_CTES}
SELECT stats_dttm,
       CASE log_type WHEN 'V' THEN 'view' WHEN 'C' THEN 'click' ELSE 'other' END AS kind,
       CASE WHEN log_type NOT IN ('V', 'C') THEN 'other_type'
            WHEN inventory_id = '' THEN 'no_slot'
            WHEN ad_campaign = '' THEN 'no_campaign'
            WHEN remote_ip = '' THEN 'no_address'
            WHEN log_type = 'V' AND ad_type = '' THEN 'no_targeting'
            ELSE 'valid' END AS verdict,
       count(*) AS row_count
FROM timed GROUP BY ALL
"""

UNEXPIRED_EVENTS_PER_DAY = f"""
WITH {EVENTS_CTES},
aged AS (
    SELECT *, local_time + INTERVAL 90 DAYS > TIMESTAMP '2024-06-03 21:00:00' AS stays FROM timed
)
SELECT stats_dttm, count(*) AS rows_before, count(*) FILTER (stays) AS rows_kept,
       timezone('UTC', min(created_date) FILTER (stays)) AS oldest_kept
FROM aged GROUP BY stats_dttm
"""

UNEXPIRED_VIEWS_PER_HOUR = """
WITH aged AS (
    SELECT *, timezone('Asia/Seoul', batch_dttm) + INTERVAL 90 DAYS
              > TIMESTAMP '2024-05-27 22:15:00' AS stays
    FROM labeled_history
)
SELECT stats_dttm, stats_hh, count(*) AS rows_before, count(*) FILTER (stays) AS rows_kept,
       count(*) FILTER (stays AND click_yn = 1) AS positives_kept
FROM aged GROUP BY ALL
"""

MIGRATED_LOG_WITHOUT_SAMPLE_KEY = f"""
SELECT * EXCLUDE (random_sample, pname) REPLACE ({select_as_utc("log_dttm", "batch_dttm")})
FROM labeled_history
"""

COMBINED_LABELED_LOGS = f"""
SELECT * EXCLUDE (random_sample, batch_dttm) REPLACE (
    {select_as_utc("log_dttm")}, {CLEAN_IP_EXPR} AS remote_ip, if(random_sample IS NULL, pname, NULL) AS pname
)
FROM labeled_history WHERE advrts_tp_code = 'AD'
"""

LATEST_LOADS = f"""
SELECT * REPLACE ({select_as_utc("log_dttm", "batch_dttm")}) FROM labeled_history h
QUALIFY rank() OVER (
    PARTITION BY stats_dttm, stats_hh, media_script_no ORDER BY h.batch_dttm DESC
) = 1
"""

SAMPLES_PER_DAY = """
WITH sampled AS (
    SELECT 'minutes' AS sample_kind, n, h.* FROM labeled_history h
    JOIN range(10) tenths(n) ON stats_minute BETWEEN 6 * n AND 6 * n + 5
    UNION ALL
    SELECT 'band', n, h.* FROM labeled_history h JOIN range(20) bands(n)
      ON random_sample::DOUBLE > n / 20 AND random_sample::DOUBLE < (n + 1) / 20
    UNION ALL
    SELECT 'all', 0, * FROM labeled_history
)
SELECT stats_dttm, sample_kind, n::INT AS sample_no, count(*) AS row_count,
       count(*) FILTER (click_yn = 1) AS positives,
       timezone('UTC', min(log_dttm)) AS first_event, timezone('UTC', max(log_dttm)) AS last_event
FROM sampled GROUP BY stats_dttm, sample_kind, n
"""
