"""Reference SQL (DuckDB dialect) stating what the dump jobs return.

These statements run over tables registered as views under their stored
names (``dump_lines``, ``revision_feed``, ...).  They restate the rules
with plain per-file windows - simple, single-machine formulations - and
the tests compare the distributed jobs with them.
"""

from __future__ import annotations


def _tag(tag: str) -> str:
    pattern = f"'(?s)<{tag}>(.*?)</{tag}>'"
    return f"CASE WHEN regexp_matches(line, {pattern}) THEN regexp_extract(line, {pattern}, 1) END"


# One row per revision of the dump: file, position, title, username, ip, comment.
DUMP_REVISIONS_SQL = f"""
WITH feats AS (
  SELECT file_name, line_no,
         contains(line, '<revision>') AS is_open,
         contains(line, '</revision>') AS is_close,
         {_tag('title')} AS title,
         {_tag('username')} AS username,
         {_tag('ip')} AS ip,
         {_tag('comment')} AS comment
  FROM dump_lines
), filled AS (
  SELECT *,
         max(CASE WHEN is_open THEN line_no END) OVER upto AS open_ln,
         count(CASE WHEN is_open THEN 1 END) OVER upto AS open_seq,
         max(CASE WHEN is_close THEN line_no END) OVER before AS close_before,
         last_value(title IGNORE NULLS) OVER before AS title_before
  FROM feats
  WINDOW upto AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         before AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT file_name AS source_file,
       CAST(max(CASE WHEN line_no = open_ln THEN open_seq END) AS BIGINT) AS rev_seq,
       max(CASE WHEN line_no = open_ln THEN title_before END) AS article_title,
       arg_max(username, line_no) FILTER (WHERE username IS NOT NULL) AS username,
       arg_max(ip, line_no) FILTER (WHERE ip IS NOT NULL) AS ip,
       arg_max(comment, line_no) FILTER (WHERE comment IS NOT NULL) AS comment
FROM filled
WHERE open_ln IS NOT NULL AND (close_before IS NULL OR close_before < open_ln)
GROUP BY file_name, open_ln
"""

_CONTRIBUTOR = (
    "CASE WHEN length(username) > 0 THEN username "
    "WHEN length(ip) > 0 THEN 'IP:' || ip END"
)


def _revert(comment: str) -> str:
    return (
        f"CASE WHEN contains(lower({comment}), 'revert') OR contains(lower({comment}), 'rv ') "
        "THEN 1 ELSE 0 END"
    )


# Per revision: contributor identity and revert flag.
DUMP_REVISION_FLAGS_SQL = f"""
SELECT source_file, rev_seq, {_CONTRIBUTOR} AS contributor, {_revert('comment')} AS is_revert
FROM ({DUMP_REVISIONS_SQL}) r
"""

# Revisions per title.
DUMP_EDIT_COUNTS_SQL = f"""
SELECT article_title, CAST(count(*) AS BIGINT) AS edit_count
FROM ({DUMP_REVISIONS_SQL}) r
WHERE length(article_title) > 0
GROUP BY article_title
"""

# Edits and reverts per contributor.
DUMP_CONTRIBUTOR_STATS_SQL = f"""
SELECT contributor, CAST(count(*) AS BIGINT) AS edits, CAST(sum(is_revert) AS BIGINT) AS reverts
FROM ({DUMP_REVISION_FLAGS_SQL}) f
WHERE contributor IS NOT NULL
GROUP BY contributor
"""

# Edits and reverts per contributor with the comment carried from preceding
# contributor-less revisions (run = attributed revisions seen before).
DUMP_LEGACY_CONTRIBUTOR_STATS_SQL = f"""
WITH r AS (
  SELECT source_file, rev_seq, comment, {_CONTRIBUTOR} AS contributor
  FROM ({DUMP_REVISIONS_SQL}) x
), runs AS (
  SELECT *, coalesce(count(contributor) OVER (PARTITION BY source_file ORDER BY rev_seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM r
), carried AS (
  SELECT *, last_value(CASE WHEN contributor IS NULL THEN comment END IGNORE NULLS)
              OVER (PARTITION BY source_file, run ORDER BY rev_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pending
  FROM runs
)
SELECT contributor, CAST(count(*) AS BIGINT) AS edits,
       CAST(sum({_revert('coalesce(comment, pending)')}) AS BIGINT) AS reverts
FROM carried
WHERE contributor IS NOT NULL
GROUP BY contributor
"""

# Per file: pages, opened and closed revisions, unattributed revisions, completeness.
DUMP_FILE_SUMMARY_SQL = f"""
WITH per_file AS (
  SELECT file_name,
         CAST(count(*) FILTER (WHERE contains(line, '<page>')) AS BIGINT) AS pages,
         CAST(count(*) FILTER (WHERE contains(line, '<revision>')) AS BIGINT) AS revisions,
         CAST(count(*) FILTER (WHERE contains(line, '</revision>')) AS BIGINT) AS closed_revisions,
         bool_or(contains(line, '</mediawiki>')) AS complete
  FROM dump_lines GROUP BY file_name
), un AS (
  SELECT source_file, CAST(count(*) FILTER (WHERE contributor IS NULL) AS BIGINT) AS unattributed
  FROM ({DUMP_REVISION_FLAGS_SQL}) f GROUP BY source_file
)
SELECT p.file_name, pages, revisions, closed_revisions, CAST(coalesce(unattributed, 0) AS BIGINT) AS unattributed, complete
FROM per_file p LEFT JOIN un ON un.source_file = p.file_name
"""


def top_articles_sql(counts_sql: str) -> str:
    return f"""
SELECT article_title, edit_count FROM ({counts_sql}) c
ORDER BY edit_count DESC, article_title ASC LIMIT 20
"""


def edit_distribution_sql(counts_sql: str) -> str:
    return f"""
SELECT CASE WHEN edit_count BETWEEN 1 AND 10 THEN '1-10 edits'
            WHEN edit_count BETWEEN 11 AND 100 THEN '11-100 edits'
            WHEN edit_count BETWEEN 101 AND 1000 THEN '101-1000 edits'
            ELSE 'Over 1000 edits' END AS edit_bucket,
       CAST(count(*) AS BIGINT) AS article_count
FROM ({counts_sql}) c GROUP BY 1
"""


def storm_candidates_sql(counts_sql: str) -> str:
    return f"""
SELECT article_title, edit_count FROM ({counts_sql}) c
WHERE edit_count > 1000 ORDER BY edit_count DESC, article_title
"""


def tier_counts_sql(counts_sql: str) -> str:
    return f"""
WITH c AS ({counts_sql})
SELECT t.tier, CAST(count(c.article_title) AS BIGINT) AS article_count
FROM (VALUES ('extreme', 1), ('high', 2), ('medium', 3), ('low', 4)) AS t(tier, ord)
LEFT JOIN c ON t.tier = CASE WHEN c.edit_count > 10000 THEN 'extreme'
                             WHEN c.edit_count > 5000 THEN 'high'
                             WHEN c.edit_count > 1000 THEN 'medium'
                             WHEN c.edit_count <> 0 THEN 'low' END
GROUP BY t.tier, t.ord ORDER BY t.ord
"""


def revert_pct_sql(reverts: str, edits: str) -> str:
    """Exact half-away-from-zero percentage with two decimals, NULL when edits is 0."""
    r, e = f"CAST({reverts} AS HUGEINT)", f"CAST({edits} AS HUGEINT)"
    return (
        f"CASE WHEN {e} <> 0 THEN sign({r}) * sign({e}) * "
        f"CAST((abs({r}) * 20000 + abs({e})) // (2 * abs({e})) AS DOUBLE) / 100 END"
    )


def ratio_sql(reverts: str, edits: str) -> str:
    return f"CAST(CAST({reverts} AS FLOAT) / CAST({edits} AS FLOAT) AS FLOAT)"


def clean_sql(stats_sql: str) -> str:
    """Cleaned contributors: no bots, no anonymous editors, at least 5 edits, float ratio."""
    return f"""
SELECT contributor, edits, reverts, {ratio_sql('reverts', 'edits')} AS revert_ratio
FROM ({stats_sql}) s
WHERE NOT regexp_matches(contributor, '[Bb]ot') AND NOT starts_with(contributor, 'IP:') AND edits >= 5
"""


def top_contributors_sql(clean: str) -> str:
    return f"""
SELECT contributor AS username, edits AS total_edits, reverts AS total_reverts,
       {revert_pct_sql('reverts', 'edits')} AS revert_pct
FROM ({clean}) c ORDER BY edits DESC, contributor ASC LIMIT 20
"""


def suspicious_sql(clean: str) -> str:
    return f"""
SELECT contributor AS username, edits AS total_edits, reverts AS total_reverts,
       {revert_pct_sql('reverts', 'edits')} AS revert_pct
FROM ({clean}) c
WHERE CAST(revert_ratio AS DOUBLE) > 0.80 AND edits > 20
ORDER BY revert_ratio DESC, contributor ASC LIMIT 20
"""


def serving_cells_sql(counts_sql: str) -> str:
    """Title, count and tier cells per article; no tier cell for a count of 0."""
    return f"""
WITH c AS ({counts_sql})
SELECT article_title AS row_key, 'meta:title' AS column_name, article_title AS value FROM c
UNION ALL
SELECT article_title, 'stats:edit_count', CAST(edit_count AS VARCHAR) FROM c
UNION ALL
SELECT article_title, 'stats:tier',
       CASE WHEN edit_count > 10000 THEN 'extreme' WHEN edit_count > 5000 THEN 'high'
            WHEN edit_count > 1000 THEN 'medium' ELSE 'low' END
FROM c WHERE edit_count <> 0
"""


DUMP_TOP_ARTICLES_SQL = top_articles_sql(DUMP_EDIT_COUNTS_SQL)
DUMP_EDIT_DISTRIBUTION_SQL = edit_distribution_sql(DUMP_EDIT_COUNTS_SQL)
DUMP_STORM_CANDIDATES_SQL = storm_candidates_sql(DUMP_EDIT_COUNTS_SQL)
DUMP_TIER_COUNTS_SQL = tier_counts_sql(DUMP_EDIT_COUNTS_SQL)
DUMP_TOP_CONTRIBUTORS_SQL = top_contributors_sql(clean_sql(DUMP_CONTRIBUTOR_STATS_SQL))
DUMP_SUSPICIOUS_ACCOUNTS_SQL = suspicious_sql(clean_sql(DUMP_CONTRIBUTOR_STATS_SQL))
DUMP_SERVING_CELLS_SQL = serving_cells_sql(DUMP_EDIT_COUNTS_SQL)
