"""Expected results of the deterministic parts of the sample and extract queries, as DuckDB SQL."""

from clickprep.queries.shared_sql import (
    ADVERTISERS_CTES,
    CLEAN_IP_EXPR,
    GEOMETRY_CTES,
    PRODUCTS_CTE,
    select_as_utc,
)

BAND_ROWS = f"""
SELECT * REPLACE ({select_as_utc("log_dttm", "batch_dttm")})
FROM unnest([0.25, 0.97]::DOUBLE[]) bands(band_start)
JOIN labeled_history
  ON random_sample::DOUBLE > band_start AND random_sample::DOUBLE < band_start + 0.05::DOUBLE
"""

# Matches the sample exactly as long as no weekday exceeds its quota.
WEEKDAY_CANDIDATES = f"""
WITH dated AS (
    SELECT isodow(timezone('Asia/Seoul', log_dttm))::INT AS weekday, * FROM labeled_history
    WHERE stats_dttm BETWEEN 20240219 AND 20240303 AND advrts_prdt_code = '01' AND stats_minute <= 5
)
SELECT * EXCLUDE (random_sample, batch_dttm) REPLACE ({select_as_utc("log_dttm")}, {CLEAN_IP_EXPR} AS remote_ip)
FROM unnest(['AD', 'ALL']) runs(targeting)
JOIN dated ON targeting = 'ALL' OR advrts_tp_code = targeting
WHERE random_sample::DOUBLE > weekday / 8 AND random_sample::DOUBLE < weekday / 8 + 0.05::DOUBLE
"""

# Matches the extract exactly as long as the row count does not exceed the requested size.
ENRICHED_ROWS = f"""
WITH {PRODUCTS_CTE}, {ADVERTISERS_CTES}, {GEOMETRY_CTES}
SELECT h.* EXCLUDE (random_sample, pname, batch_dttm) REPLACE ({select_as_utc("log_dttm")}),
       a.* EXCLUDE (adver_id), s.* EXCLUDE (media_script_no), p.* EXCLUDE (adver_id, pcode)
FROM labeled_history h
JOIN advertisers a ON a.adver_id = h.adver_id
JOIN sized_slots s ON s.media_script_no = h.media_script_no
LEFT JOIN products p ON p.adver_id = h.adver_id AND p.pcode = h.pcode
WHERE stats_dttm BETWEEN 20240219 AND 20240303
"""
