"""Expected contents of the streaming jobs' output tables after the stream ends, as DuckDB SQL."""

from clickprep.queries.shared_sql import (
    ADVERTISERS_CTES,
    COUNT_AGGS,
    EVENTS_CTES,
    GEOMETRY_CTES,
    LABELED_CTES,
    select_as_utc,
)

ARCHIVE_TOTALS = f"""
WITH {EVENTS_CTES}
SELECT stats_dttm, log_type, count(*) AS row_count,
       sum(cpoint)::DECIMAL(23, 2) AS cpoint_sum, sum(mpoint)::DECIMAL(23, 2) AS mpoint_sum,
       timezone('UTC', min(created_date)) AS first_event,
       timezone('UTC', max(created_date)) AS last_event
FROM timed GROUP BY stats_dttm, log_type
"""

# Valid only if no hour exceeds the default sample size.
LABELED_ROWS_PER_SLOT = f"""
WITH {LABELED_CTES} SELECT stats_dttm, stats_hh, media_script_no, {COUNT_AGGS} FROM labeled GROUP BY ALL
"""

MATCHED_VIEWS = f"""
WITH {LABELED_CTES}
SELECT {select_as_utc("log_dttm")}, media_script_no, site_code, remote_ip, adver_id,
       {select_as_utc("click_dttm")}, click_yn
FROM pairs
"""

ACTIVE_SLOTS_WITH_START = f"""
WITH {EVENTS_CTES}
SELECT stats_dttm, stats_hh, media_script_no, count(*) AS click_count,
       timezone('UTC', list(log_dttm ORDER BY log_dttm)[5]) AS active_since
FROM clicks GROUP BY stats_dttm, stats_hh, media_script_no HAVING click_count >= 5
"""

HOURLY_TRAFFIC = f"""
WITH {EVENTS_CTES}
SELECT stats_dttm, stats_hh, media_script_no, site_code, adver_id, pltfom_tp_code,
       count(*) FILTER (log_type = 'V') AS view_count,
       count(*) FILTER (log_type = 'C') AS click_count
FROM usable GROUP BY ALL
"""

ENRICHED_VIEWS = f"""
WITH {EVENTS_CTES}, {ADVERTISERS_CTES}, {GEOMETRY_CTES}
SELECT {select_as_utc("log_dttm")}, media_script_no, site_code, adver_id, mediasite_no, media_cate_info,
       script_tp_code, width, height, size_ratio, ctgr_seq_1, ctgr_seq_2, ctgr_seq_3
FROM views JOIN sized_slots USING (media_script_no) JOIN advertisers USING (adver_id)
"""
