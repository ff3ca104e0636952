"""Expected results of the labeling queries, as DuckDB SQL.

Statements that count labeled rows are valid only if no hour exceeds the default sample size.
"""

from clickprep.queries.shared_sql import (
    COUNT_AGGS,
    COUNT_AND_RATE_AGGS,
    EVENTS_CTES,
    LABELED_CTES,
    CLICK_MATCH_CONDITION,
    MATCH_KEY_CONDITION,
    VIEW_COLUMNS,
    select_as_utc,
)

_VIEW_SELECT_LIST = f"{select_as_utc('log_dttm')}, {', '.join(VIEW_COLUMNS[1:])}"

VALID_VIEWS = f"WITH {EVENTS_CTES} SELECT {_VIEW_SELECT_LIST} FROM views"

VALID_CLICKS = f"""
WITH {EVENTS_CTES}
SELECT timezone('UTC', log_dttm) AS click_dttm, stats_dttm, stats_hh,
       media_script_no, site_code, remote_ip
FROM clicks
"""

LABELED_LOG_WITHOUT_RANDOM_KEY = f"""
WITH {LABELED_CTES}
SELECT {_VIEW_SELECT_LIST}, click_yn, TIMESTAMP '2024-03-06 15:30:00' AS batch_dttm FROM labeled
"""

ROWS_PER_LABELED_SLOT = f"""
WITH {LABELED_CTES} SELECT stats_dttm, stats_hh, media_script_no, {COUNT_AGGS} FROM labeled GROUP BY ALL
"""

BACKFILL_WITHOUT_SAMPLED_POSITIVES = f"""
WITH {LABELED_CTES},
requested AS (
    SELECT stats_dttm, unnest(range(9, 24))::INT AS stats_hh
    FROM (VALUES (20240304), (20240305), (20240306)) days(stats_dttm)
),
planned AS (
    SELECT stats_dttm, stats_hh, count(media_script_no) AS active_slots,
           count(*) FILTER (rows_before < 300) AS slots_taken,
           coalesce(sum(joined_rows) FILTER (rows_before < 300), 0)::BIGINT AS joined_rows
    FROM requested LEFT JOIN queued USING (stats_dttm, stats_hh) GROUP BY ALL
)
SELECT *, least(joined_rows, 100) AS stored_rows FROM planned
"""

CATCH_UP_HOURS = f"""
WITH {LABELED_CTES}
SELECT stats_dttm, stats_hh, {COUNT_AGGS}
FROM labeled ANTI JOIN labeled_history USING (stats_dttm, stats_hh)
WHERE hour_start BETWEEN TIMESTAMP '2024-02-26 00:00:00' AND TIMESTAMP '2024-03-06 22:00:00'
GROUP BY ALL
"""

UPSERTED_HOURS = f"""
WITH {LABELED_CTES},
fresh AS (SELECT stats_dttm, stats_hh, {COUNT_AGGS} FROM labeled GROUP BY ALL),
held AS (SELECT stats_dttm, stats_hh, {COUNT_AGGS} FROM labeled_history GROUP BY ALL)
SELECT stats_dttm, stats_hh,
       CASE WHEN held.row_count IS NULL THEN 'inserted'
            WHEN fresh.row_count IS NULL THEN 'kept' ELSE 'replaced' END AS outcome,
       coalesce(held.row_count, 0) AS rows_before,
       coalesce(fresh.row_count, held.row_count) AS row_count,
       coalesce(fresh.positives, held.positives) AS positives
FROM fresh FULL JOIN held USING (stats_dttm, stats_hh)
"""

VIEWS_LABELED_ONCE = f"""
WITH {LABELED_CTES},
counted AS (
    SELECT v.*, (SELECT count(*) FROM clicks c WHERE {CLICK_MATCH_CONDITION}) AS matching_clicks,
           EXISTS (SELECT 1 FROM clicks c WHERE {CLICK_MATCH_CONDITION} AND c.log_dttm >= v.log_dttm) AS followed
    FROM views v SEMI JOIN active USING (stats_dttm, stats_hh, media_script_no)
)
SELECT {select_as_utc("log_dttm")}, media_script_no, site_code, remote_ip, adver_id, matching_clicks,
       (matching_clicks > 0)::INT AS click_yn, followed::INT AS click_after_yn
FROM counted
"""

RANKED_ACTIVE_SLOTS = f"""
WITH {LABELED_CTES}
SELECT *, row_number() OVER (
    PARTITION BY stats_dttm, stats_hh ORDER BY click_count DESC, media_script_no
)::INT AS slot_rank
FROM active
"""

SLOTS_WITHIN_BUDGETS = f"""
WITH {LABELED_CTES}
SELECT budget::BIGINT AS budget, queued.*
FROM queued JOIN (VALUES (100), (1000), (10000), (2000000)) budgets(budget) ON rows_before < budget
"""

LABEL_FUNNEL = f"""
WITH {LABELED_CTES},
used AS (SELECT * FROM views SEMI JOIN active USING (stats_dttm, stats_hh, media_script_no)),
steps AS (
    SELECT stats_dttm, stats_hh, 1 AS step FROM timed
    UNION ALL SELECT stats_dttm, stats_hh, 2 FROM views
    UNION ALL SELECT stats_dttm, stats_hh, 3 FROM clicks
    UNION ALL SELECT stats_dttm, stats_hh, 4 FROM active
    UNION ALL SELECT stats_dttm, stats_hh, 5 FROM used
    UNION ALL SELECT v.stats_dttm, v.stats_hh, 6 FROM used v SEMI JOIN clicks c ON {CLICK_MATCH_CONDITION}
    UNION ALL SELECT v.stats_dttm, v.stats_hh, 7 FROM used v LEFT JOIN clicks c ON {CLICK_MATCH_CONDITION}
)
SELECT stats_dttm, stats_hh,
       count(*) FILTER (step = 1) AS raw_events, count(*) FILTER (step = 2) AS valid_views,
       count(*) FILTER (step = 3) AS valid_clicks, count(*) FILTER (step = 4) AS active_slots,
       count(*) FILTER (step = 5) AS active_views, count(*) FILTER (step = 6) AS matched_views,
       count(*) FILTER (step = 7) AS joined_rows
FROM steps GROUP BY ALL
"""

WORST_FAN_OUT = f"""
WITH {EVENTS_CTES},
keyed AS (
    SELECT hour_start, stats_dttm, stats_hh, media_script_no, site_code, remote_ip,
           count(*) AS view_count
    FROM views GROUP BY ALL
),
matched AS (
    SELECT v.*, count(*) AS click_count FROM keyed v JOIN clicks c ON {CLICK_MATCH_CONDITION} GROUP BY ALL
),
extra AS (SELECT * EXCLUDE (hour_start), view_count * (click_count - 1) AS extra_rows FROM matched)
SELECT row_number() OVER (
    ORDER BY extra_rows DESC, stats_dttm, stats_hh, media_script_no, site_code, remote_ip
)::INT AS key_rank, *
FROM extra WHERE extra_rows > 0 QUALIFY key_rank <= 100
"""

PARAMETER_SWEEP = f"""
WITH {EVENTS_CTES},
looking AS (SELECT *, unnest([0, 1, 2]) AS look_ahead FROM views),
counted AS (
    SELECT look_ahead,
           (SELECT count(*) FROM clicks c
            WHERE c.media_script_no = v.media_script_no AND c.hour_start = v.hour_start) AS in_slot,
           (SELECT count(*) FROM clicks c WHERE {MATCH_KEY_CONDITION}
            AND date_diff('hour', v.hour_start, c.hour_start) BETWEEN 0 AND v.look_ahead) AS found
    FROM looking v
),
settings AS (
    SELECT min_clicks, unnest([0, 1, 2]) AS look_ahead FROM unnest([0, 1, 5, 20]) t(min_clicks)
)
SELECT min_clicks, s.look_ahead, count(found) AS view_count,
       count(*) FILTER (found > 0) AS matched_views,
       (coalesce(sum(found), 0) + count(*) FILTER (found = 0))::BIGINT AS row_count,
       coalesce(sum(found), 0)::BIGINT AS positives, positives / nullif(row_count, 0) AS click_rate
FROM settings s LEFT JOIN counted ON counted.look_ahead = s.look_ahead AND in_slot >= min_clicks
GROUP BY min_clicks, s.look_ahead
"""

CLICK_RATE_BY_SLOT_PLATFORM = f"""
WITH {LABELED_CTES}
SELECT media_script_no, pltfom_tp_code, {COUNT_AND_RATE_AGGS}
FROM pairs SEMI JOIN active USING (stats_dttm, stats_hh, media_script_no)
GROUP BY media_script_no, pltfom_tp_code
"""

ATTRIBUTED_CLICKS = f"""
WITH {EVENTS_CTES},
traced AS (
    SELECT log_dttm AS click_dttm, media_script_no, site_code, remote_ip,
           (SELECT count(*) FROM views v WHERE {CLICK_MATCH_CONDITION}) AS labeled_views,
           (SELECT max(v.log_dttm) FROM views v
            WHERE {MATCH_KEY_CONDITION} AND v.log_dttm <= c.log_dttm) AS last_view_dttm
    FROM clicks c
)
SELECT * REPLACE ({select_as_utc("click_dttm", "last_view_dttm")}),
       (epoch(click_dttm) - epoch(last_view_dttm))::BIGINT AS delay_seconds
FROM traced
"""
