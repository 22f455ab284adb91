"""Reference SQL (DuckDB dialect) stating what the part-file jobs return."""

from __future__ import annotations

from editscope.plans.dump_sql import (
    DUMP_EDIT_COUNTS_SQL,
    edit_distribution_sql,
    ratio_sql,
    revert_pct_sql,
    storm_candidates_sql,
    tier_counts_sql,
    top_articles_sql,
)

_WS = "' ' || chr(9) || chr(13) || chr(10)"
_INT = "'^ *-?[0-9]+ *$'"
_DEC = r"'^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$'"


def _int(field: str) -> str:
    return f"CASE WHEN regexp_matches({field}, {_INT}) THEN TRY_CAST(trim({field}) AS BIGINT) END"


def _float(field: str) -> str:
    v = f"TRY_CAST(trim({field}) AS FLOAT)"
    return f"CASE WHEN regexp_matches({field}, {_DEC}) AND isfinite({v}) THEN {v} END"


def _strict(table: str) -> str:
    return f"SELECT part_file, line_no, line, string_split(trim(line, {_WS}), chr(9)) AS p FROM {table}"


# Strictly read edit-count lines with their first failing reason.
CHECKED_COUNT_LINES_SQL = f"""
SELECT part_file, line_no, line, p[1] AS article_title, {_int('p[2]')} AS edit_count,
       CASE WHEN len(p) <> 2 THEN 'fields'
            WHEN length(p[1]) = 0 THEN 'title'
            WHEN {_int('p[2]')} IS NULL THEN 'count' END AS reason
FROM ({_strict('edit_count_lines')}) s
"""

# Strictly read contributor lines with their first failing reason.
CHECKED_CONTRIBUTOR_LINES_SQL = f"""
SELECT part_file, line_no, line, p[1] AS contributor, {_int('p[2]')} AS edits, {_int('p[3]')} AS reverts,
       CASE WHEN len(p) <> 3 THEN 'fields'
            WHEN length(p[1]) = 0 THEN 'name'
            WHEN {_int('p[2]')} IS NULL THEN 'edits'
            WHEN {_int('p[3]')} IS NULL THEN 'reverts' END AS reason
FROM ({_strict('contributor_stat_lines')}) s
"""

# Valid cleaned-contributor lines as report rows.
VALID_CLEAN_ROWS_SQL = f"""
SELECT p[1] AS username, {_int('p[2]')} AS total_edits, {_int('p[3]')} AS total_reverts,
       {_float('p[4]')} AS revert_ratio
FROM ({_strict('clean_contributor_lines')}) s
WHERE len(p) = 4 AND length(p[1]) > 0 AND {_int('p[2]')} IS NOT NULL
  AND {_int('p[3]')} IS NOT NULL AND {_float('p[4]')} IS NOT NULL
"""

MERGE_ARTICLE_COUNTS_SQL = f"""
SELECT article_title, CAST(sum(edit_count) AS BIGINT) AS edit_count
FROM ({CHECKED_COUNT_LINES_SQL}) c WHERE reason IS NULL GROUP BY article_title
"""

MERGE_CONTRIBUTOR_COUNTS_SQL = f"""
SELECT contributor, CAST(sum(edits) AS BIGINT) AS edits, CAST(sum(reverts) AS BIGINT) AS reverts
FROM ({CHECKED_CONTRIBUTOR_LINES_SQL}) c WHERE reason IS NULL GROUP BY contributor
"""

QUARANTINE_COUNT_LINES_SQL = f"""
SELECT part_file, line_no, line, reason FROM ({CHECKED_COUNT_LINES_SQL}) c WHERE reason IS NOT NULL
"""

QUARANTINE_CONTRIBUTOR_LINES_SQL = f"""
SELECT part_file, line_no, line, reason FROM ({CHECKED_CONTRIBUTOR_LINES_SQL}) c WHERE reason IS NOT NULL
"""


def _lenient(table: str) -> str:
    body = "CASE WHEN ends_with(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END"
    return f"""
SELECT part_file, line_no, string_split(b, chr(9)) AS p
FROM (SELECT part_file, line_no, {body} AS b FROM {table}) x WHERE length(b) > 0
"""


LOAD_ARTICLE_EDITS_SQL = f"""
SELECT part_file, line_no, p[1] AS article_title, {_int('p[2]')} AS edit_count
FROM ({_lenient('edit_count_lines')}) l
"""

LOAD_CONTRIBUTOR_STATS_SQL = f"""
SELECT part_file, line_no, p[1] AS contributor, {_int('p[2]')} AS edits, {_int('p[3]')} AS reverts
FROM ({_lenient('contributor_stat_lines')}) l
"""

LOAD_CLEAN_CONTRIBUTORS_SQL = f"""
SELECT part_file, line_no, p[1] AS username, {_int('p[2]')} AS total_edits,
       {_int('p[3]')} AS total_reverts, {_float('p[4]')} AS revert_ratio
FROM ({_lenient('clean_contributor_lines')}) l
"""

EXPORT_ARTICLE_EDITS_TSV_SQL = f"""
SELECT article_title || chr(9) || CAST(edit_count AS VARCHAR) AS line FROM ({MERGE_ARTICLE_COUNTS_SQL}) m
"""

CLEAN_CONTRIBUTORS_SQL = f"""
SELECT contributor, edits, reverts, {ratio_sql('reverts', 'edits')} AS revert_ratio
FROM ({MERGE_CONTRIBUTOR_COUNTS_SQL}) s
WHERE NOT regexp_matches(contributor, '[Bb]ot') AND NOT starts_with(contributor, 'IP:') AND edits >= 5
"""

TOP_ARTICLES_SQL = top_articles_sql(MERGE_ARTICLE_COUNTS_SQL)
EDIT_DISTRIBUTION_SQL = edit_distribution_sql(MERGE_ARTICLE_COUNTS_SQL)
STORM_CANDIDATES_SQL = storm_candidates_sql(MERGE_ARTICLE_COUNTS_SQL)
CONTENTION_TIER_COUNTS_SQL = tier_counts_sql(MERGE_ARTICLE_COUNTS_SQL)

TOP_CONTRIBUTORS_SQL = f"""
SELECT username, total_edits, total_reverts, {revert_pct_sql('total_reverts', 'total_edits')} AS revert_pct
FROM ({VALID_CLEAN_ROWS_SQL}) v
ORDER BY total_edits DESC, username ASC, total_reverts DESC LIMIT 20
"""

SUSPICIOUS_ACCOUNTS_SQL = f"""
SELECT username, total_edits, total_reverts, {revert_pct_sql('total_reverts', 'total_edits')} AS revert_pct
FROM ({VALID_CLEAN_ROWS_SQL}) v
WHERE CAST(revert_ratio AS DOUBLE) > 0.80 AND total_edits > 20
ORDER BY revert_ratio DESC, username ASC, total_edits DESC LIMIT 20
"""

ARTICLE_LABELS_SQL = f"""
SELECT article_title, edit_count,
       CASE WHEN edit_count BETWEEN 1 AND 10 THEN '1-10 edits'
            WHEN edit_count BETWEEN 11 AND 100 THEN '11-100 edits'
            WHEN edit_count BETWEEN 101 AND 1000 THEN '101-1000 edits'
            ELSE 'Over 1000 edits' END AS edit_bucket,
       CASE WHEN edit_count > 10000 THEN 'extreme' WHEN edit_count > 5000 THEN 'high'
            WHEN edit_count > 1000 THEN 'medium' WHEN edit_count <> 0 THEN 'low' END AS tier,
       edit_count > 1000 AS is_storm
FROM ({MERGE_ARTICLE_COUNTS_SQL}) m
"""

# Stored counts plus the dump's counts, per title.
INCREMENTAL_ARTICLE_COUNTS_SQL = f"""
SELECT article_title, CAST(sum(edit_count) AS BIGINT) AS edit_count FROM (
  SELECT article_title, edit_count FROM ({MERGE_ARTICLE_COUNTS_SQL}) s
  UNION ALL SELECT article_title, edit_count FROM ({DUMP_EDIT_COUNTS_SQL}) d
) u GROUP BY article_title
"""
