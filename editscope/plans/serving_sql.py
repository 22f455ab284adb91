"""Reference SQL (DuckDB dialect) stating what the serving jobs return."""

from __future__ import annotations

from editscope.plans.dump_sql import serving_cells_sql
from editscope.plans.table_sql import MERGE_ARTICLE_COUNTS_SQL

# Cells after the whole put log: last put per cell by seq, first put per row.
SERVING_CELLS_SQL = """
WITH p AS (
  SELECT row_key, family || ':' || qualifier AS column_name, value, seq,
         min(seq) OVER (PARTITION BY row_key) AS first_seq,
         row_number() OVER (PARTITION BY row_key, family || ':' || qualifier ORDER BY seq DESC) AS newest
  FROM cell_puts
)
SELECT row_key, column_name, value, seq, first_seq FROM p WHERE newest = 1
"""

SERVING_GET_SQL = f"""
SELECT row_key, column_name, value FROM ({SERVING_CELLS_SQL}) c
WHERE row_key IN ('Project:Help desk/Open questions', 'No such article')
"""

SERVING_SCAN_SQL = f"""
SELECT row_key, min(first_seq) AS first_seq,
       max(CASE WHEN column_name = 'meta:title' THEN value END) AS title,
       max(CASE WHEN column_name = 'stats:edit_count' THEN value END) AS edit_count,
       max(CASE WHEN column_name = 'stats:tier' THEN value END) AS tier
FROM ({SERVING_CELLS_SQL}) c GROUP BY row_key ORDER BY first_seq
"""

SERVING_SCAN_HEAD_SQL = f"SELECT * FROM ({SERVING_SCAN_SQL}) s ORDER BY first_seq LIMIT 10"

SERVING_SCAN_TIER_SQL = f"""
SELECT row_key,
       CASE WHEN bool_or(column_name = 'stats:edit_count')
            THEN max(CASE WHEN column_name = 'stats:edit_count' THEN value END) ELSE '' END AS edit_count,
       max(CASE WHEN column_name = 'stats:tier' THEN value END) AS tier
FROM ({SERVING_CELLS_SQL}) c GROUP BY row_key
HAVING max(CASE WHEN column_name = 'stats:tier' THEN value END) = 'extreme'
ORDER BY min(first_seq)
"""

SERVING_SUMMARY_SQL = f"""
WITH r AS (
  SELECT row_key, max(CASE WHEN column_name = 'stats:tier' THEN value END) AS tier
  FROM ({SERVING_CELLS_SQL}) c GROUP BY row_key
)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE tier = 'extreme') AS BIGINT) AS extreme_rows,
       CAST(count(*) FILTER (WHERE tier = 'high') AS BIGINT) AS high_rows
FROM r
"""

SERVING_LOAD_SQL = serving_cells_sql(MERGE_ARTICLE_COUNTS_SQL)

# Stored cells refreshed by the load's cells: refreshed values win, others stay.
SERVING_REFRESH_SQL = f"""
WITH old AS ({SERVING_CELLS_SQL}), fresh AS ({SERVING_LOAD_SQL})
SELECT row_key, column_name, value FROM fresh
UNION ALL
SELECT o.row_key, o.column_name, o.value FROM old o
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.row_key = o.row_key AND f.column_name = o.column_name)
"""
