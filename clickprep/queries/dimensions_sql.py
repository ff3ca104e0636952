"""Reference DuckDB SQL for the dimension and statistics queries."""

from clickprep.queries.shared_sql import ADVERTISERS_CTES, GEOMETRY_CTES, PRODUCTS_CTE

_SNAPSHOT_HOUR_COLUMN = "'2024030700' AS stats_dttm"

_CLICKED_STATS_CTE = """
clicked AS (
    SELECT * REPLACE (try_cast(stats_hh AS INT) AS stats_hh) FROM hourly_stats
    WHERE stats_dttm BETWEEN 20240219 AND 20240306
      AND try_strptime(stats_dttm::VARCHAR, '%Y%m%d') IS NOT NULL
      AND regexp_full_match(stats_hh, '[01][0-9]|2[0-3]')
      AND advrts_prdt_code = '01' AND itl_tp_code = '01' AND click_cnt > 0
)"""

# A shortest path never revisits a node, so the tree's row count bounds the recursion depth.
ANCESTRY_CTES = """
edges AS (
    SELECT child.ctgr_seq AS child, parent.ctgr_seq AS parent
    FROM category_tree child JOIN category_tree parent ON parent.ctgr_seq_new = child.hirnk_ctgr_seq
),
walks AS (
    SELECT ctgr_seq, ctgr_seq AS ancestor_seq, 0 AS steps FROM category_tree
    UNION
    SELECT ctgr_seq, parent, steps + 1 FROM walks JOIN edges ON child = ancestor_seq
    WHERE steps < (SELECT count(*) FROM category_tree)
)"""

PRODUCT_SNAPSHOT = (
    f"WITH {PRODUCTS_CTE} SELECT {_SNAPSHOT_HOUR_COLUMN}, * FROM products"
)

ADVERTISER_SNAPSHOT = (
    f"WITH {ADVERTISERS_CTES} SELECT {_SNAPSHOT_HOUR_COLUMN}, * FROM advertisers"
)

MEDIA_SNAPSHOT = f"WITH {GEOMETRY_CTES} SELECT {_SNAPSHOT_HOUR_COLUMN}, * FROM media"

CODE_SNAPSHOT = f"SELECT {_SNAPSHOT_HOUR_COLUMN}, * FROM code_dictionary"

KEYWORD_SNAPSHOT = f"""
SELECT {_SNAPSHOT_HOUR_COLUMN}, code_id AS kwrd_seq, code_val AS kwrd_nm
FROM code_dictionary WHERE code_tp_id = 'KEYWORD'
"""

TABLE_INVENTORY = f"""
WITH {PRODUCTS_CTE}, {ADVERTISERS_CTES}, {GEOMETRY_CTES}, {_CLICKED_STATS_CTE},
stamped AS (
    SELECT 'product' AS table_name, count(*) AS row_count FROM products
    UNION ALL SELECT 'advertiser', count(*) FROM advertisers
    UNION ALL SELECT 'media', count(*) FROM media
    UNION ALL SELECT 'code', count(*) FROM code_dictionary
)
SELECT *, (row_count > 0)::INT AS snapshots, if(row_count > 0, '2024030700', NULL) AS newest_stamp
FROM stamped
UNION ALL SELECT 'stats', count(*), NULL, NULL FROM clicked WHERE advrts_tp_code = '01'
"""

SLOT_GEOMETRY = f"WITH {GEOMETRY_CTES} SELECT * FROM sized_slots"

CATEGORY_PATHS = f"WITH {ADVERTISERS_CTES} SELECT * FROM paths"

CATEGORY_ANCESTORS = f"""
WITH RECURSIVE {ANCESTRY_CTES},
cyclic AS (SELECT ctgr_seq FROM walks WHERE ctgr_seq = ancestor_seq AND steps > 0),
shortest AS (SELECT ctgr_seq, ancestor_seq, min(steps) AS distance FROM walks GROUP BY 1, 2)
SELECT s.ctgr_seq, ancestor_seq, ctgr_nm AS ancestor_nm, distance,
       ancestor_seq IN (SELECT ctgr_seq FROM cyclic) AS in_cycle
FROM shortest s JOIN category_tree t ON t.ctgr_seq = ancestor_seq
"""

COPIED_STATS = (
    f"WITH {_CLICKED_STATS_CTE} SELECT * FROM clicked WHERE advrts_tp_code = '01'"
)

STATS_BY_DAY_AND_TARGETING = f"""
WITH {_CLICKED_STATS_CTE}
SELECT stats_dttm, advrts_tp_code,
       CASE WHEN advrts_tp_code = '02' THEN 2 WHEN stats_dttm >= 20240301 THEN 3 ELSE 1 END
           AS last_run,
       count(*) AS row_count, sum(tot_eprs_cnt)::BIGINT AS tot_eprs_cnt,
       sum(par_eprs_cnt)::BIGINT AS par_eprs_cnt, sum(click_cnt)::BIGINT AS click_cnt
FROM clicked WHERE advrts_tp_code IN ('01', '02') GROUP BY ALL
"""
