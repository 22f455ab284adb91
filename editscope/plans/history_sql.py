"""Reference SQL (DuckDB dialect) stating what the page history and revert jobs return."""

from __future__ import annotations

from editscope.plans.dump_sql import _CONTRIBUTOR, _revert, _tag, DUMP_REVISIONS_SQL
from editscope.plans.feed_sql import _ESCAPED_TITLE, FEED_CLEAN_CONTRIBUTORS_SQL, FEED_DEDUP_SQL, HOURLY_EDIT_COUNTS_SQL
from editscope.plans.serving_sql import SERVING_CELLS_SQL


def _history(table: str) -> str:
    """Revisions of a table of dump lines with their own id, their parent's, the hash of their text and their time."""
    return f"""
WITH opened AS (
  SELECT *, max(CASE WHEN contains(line, '<revision>') THEN line_no END) OVER upto AS open_ln,
         count(CASE WHEN contains(line, '<revision>') THEN 1 END) OVER upto AS rev_seq,
         max(CASE WHEN contains(line, '</revision>') THEN line_no END) OVER before AS close_before,
         last_value({_tag('title')} IGNORE NULLS) OVER before AS title_before
  FROM {table}
  WINDOW upto AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         before AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), whole AS (
  SELECT file_name AS source_file, rev_seq, arg_min(title_before, line_no) AS article_title,
         string_agg(line, chr(10) ORDER BY line_no) AS body,
         arg_max({_tag('username')}, line_no) FILTER (WHERE {_tag('username')} IS NOT NULL) AS username,
         arg_max({_tag('ip')}, line_no) FILTER (WHERE {_tag('ip')} IS NOT NULL) AS ip,
         arg_max({_tag('comment')}, line_no) FILTER (WHERE {_tag('comment')} IS NOT NULL) AS comment
  FROM opened WHERE open_ln IS NOT NULL AND (close_before IS NULL OR close_before < open_ln)
  GROUP BY file_name, open_ln, rev_seq
)
SELECT source_file, rev_seq, article_title, {_CONTRIBUTOR} AS contributor, comment,
       try_strptime(regexp_extract(body, '<timestamp>(.*?)</timestamp>', 1), '%Y-%m-%dT%H:%M:%SZ') AS saved_at,
       nullif(regexp_extract(split_part(body, '<contributor', 1), '<id>(.*?)</id>', 1), '') AS revision_id,
       nullif(regexp_extract(body, '<parentid>(.*?)</parentid>', 1), '') AS parent_id,
       nullif(regexp_extract(body, '<sha1>(.*?)</sha1>', 1), '') AS sha1
FROM whole
"""


REEXPORTED_REVISIONS_SQL = _history("reexport_lines")

# Revisions with a repeated id or a parent that is not the page's previous revision.
FAULTY_REVISION_IDS_SQL = f"""
WITH r AS (
  SELECT *, revision_id IS NOT NULL AND count(*) OVER (PARTITION BY revision_id) > 1 AS id_repeats,
         lag(revision_id) OVER page AS previous_id, row_number() OVER page AS place
  FROM ({REEXPORTED_REVISIONS_SQL}) x
  WINDOW page AS (PARTITION BY article_title ORDER BY source_file, rev_seq)
), judged AS (
  SELECT *, coalesce(length(article_title), 0) > 0 AND NOT (CASE WHEN place = 1 THEN parent_id IS NULL
            ELSE coalesce(parent_id = previous_id, false) END) AS parent_breaks
  FROM r
)
SELECT source_file, rev_seq, article_title, revision_id, parent_id, id_repeats, parent_breaks
FROM judged WHERE id_repeats OR parent_breaks
"""

_PLACED = f"""
SELECT *, row_number() OVER (PARTITION BY article_title ORDER BY source_file, rev_seq) AS place
FROM (SELECT *, row_number() OVER (PARTITION BY revision_id ORDER BY source_file, rev_seq) AS copy
      FROM ({REEXPORTED_REVISIONS_SQL}) x
      WHERE length(article_title) > 0 AND revision_id IS NOT NULL AND sha1 IS NOT NULL) y
WHERE copy = 1
"""

_REVERTS = """
SELECT * FROM (
  SELECT *, lag(revision_id) OVER same AS restored_id, place - lag(place) OVER same - 1 AS undone_edits
  FROM placed WINDOW same AS (PARTITION BY article_title, sha1 ORDER BY place)
) z WHERE undone_edits > 0
"""

# Revisions that restore an earlier text of their page.
EXACT_REVERTS_SQL = f"""
WITH placed AS ({_PLACED})
SELECT revision_id, article_title, contributor, restored_id, undone_edits FROM ({_REVERTS}) r
"""

# Pairs who undid each other's edits, by comparing every revert with every revision it undoes.
EDIT_WAR_PAIRS_SQL = f"""
WITH placed AS ({_PLACED}), undid AS (
  SELECT DISTINCT r.article_title, r.revision_id, r.contributor AS x, p.contributor AS y
  FROM ({_REVERTS}) r JOIN placed p ON p.article_title = r.article_title
   AND p.place < r.place AND p.place >= r.place - r.undone_edits AND p.contributor <> r.contributor
), counted AS (SELECT article_title, x, y, count(*) AS n FROM undid GROUP BY ALL)
SELECT a.article_title, a.x, a.y, a.n, b.n
FROM counted a JOIN counted b ON a.article_title = b.article_title AND a.x = b.y AND a.y = b.x AND a.x < a.y
"""

# Edits, reverts and people reverting, per article of the dump.
ARTICLE_REVERT_STATS_SQL = f"""
SELECT article_title, count(*) AS edits, CAST(sum(is_revert) AS BIGINT) AS reverts,
       count(DISTINCT CASE WHEN is_revert = 1 THEN contributor END) AS reverters, sum(is_revert) / count(*) AS revert_share
FROM (SELECT article_title, {_CONTRIBUTOR} AS contributor, {_revert('comment')} AS is_revert FROM ({DUMP_REVISIONS_SQL}) r) f
WHERE length(article_title) > 0
GROUP BY article_title
"""

# Reverts per contributor and article, with the contributor's total.
CONTRIBUTOR_REVERT_TARGETS_SQL = f"""
WITH pairs AS (
  SELECT {_CONTRIBUTOR} AS contributor, article_title, count(*) AS reverts
  FROM ({DUMP_REVISIONS_SQL}) r
  WHERE length(article_title) > 0 AND {_CONTRIBUTOR} IS NOT NULL AND {_revert('comment')} = 1
  GROUP BY ALL
)
SELECT *, CAST(sum(reverts) OVER who AS BIGINT) AS total_reverts, reverts / sum(reverts) OVER who AS revert_share
FROM pairs WINDOW who AS (PARTITION BY contributor)
"""

_FEED_REVERTS = f"""
SELECT article_title, coalesce(username, 'IP:' || ip) AS contributor, event_ts
FROM ({FEED_DEDUP_SQL}) d
WHERE article_title IS NOT NULL AND coalesce(username, ip) IS NOT NULL AND {_revert('comment')} = 1
"""

# More than three reverts on one article within 24 hours.
REVERT_RULE_BREACHES_SQL = f"""
SELECT contributor, article_title, max(n) AS max_reverts, min(event_ts) AS first_breach_ts
FROM (SELECT *, count(*) OVER (PARTITION BY contributor, article_title ORDER BY event_ts
                               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS n
      FROM ({_FEED_REVERTS}) r) c
WHERE n > 3 GROUP BY contributor, article_title
"""

# Pairs of accounts whose reverts lie within an hour on at least two articles.
COORDINATED_PAIRS_SQL = f"""
WITH r AS (SELECT * FROM ({_FEED_REVERTS}) f WHERE contributor IN (SELECT contributor FROM ({FEED_CLEAN_CONTRIBUTORS_SQL}) c))
SELECT a.contributor, b.contributor, count(DISTINCT a.article_title) AS shared_articles
FROM r a JOIN r b ON a.article_title = b.article_title AND a.contributor < b.contributor
 AND abs(epoch_us(a.event_ts) - epoch_us(b.event_ts)) <= 3600000000
GROUP BY ALL HAVING count(DISTINCT a.article_title) >= 2
"""

# Articles edited more than five times within one hour.
HOURLY_ALERTS_SQL = f"SELECT * FROM ({HOURLY_EDIT_COUNTS_SQL}) h WHERE edit_count > 5"

# Cells of the keys from 'Project:' up to 'User:'.
SERVING_RANGE_SQL = f"""
SELECT row_key, column_name, value FROM ({SERVING_CELLS_SQL}) c
WHERE row_key >= 'Project:' AND row_key < 'User:' ORDER BY row_key, column_name
"""

# For every revision the first revert whose undone run it lies in, by comparing it with every revert of its page.
EDIT_SURVIVAL_SQL = f"""
WITH placed AS ({_PLACED}), reverts AS ({_REVERTS}), first AS (
  SELECT p.revision_id, min(r.place) AS place FROM placed p JOIN reverts r
   ON p.article_title = r.article_title AND p.place < r.place AND p.place >= r.place - r.undone_edits
  GROUP BY p.revision_id
)
SELECT p.revision_id, p.article_title, p.contributor, r.revision_id AS undone_by, r.contributor AS undone_by_contributor,
       CAST(epoch(r.saved_at) - epoch(p.saved_at) AS BIGINT) AS survival_seconds
FROM placed p LEFT JOIN first f ON p.revision_id = f.revision_id
LEFT JOIN reverts r ON p.article_title = r.article_title AND f.place = r.place
"""

# Edits per contributor that somebody else undid, with the median time they had stood.
REVERTED_CONTRIBUTORS_SQL = f"""
WITH e AS (
  SELECT *, undone_by IS NOT NULL AND undone_by_contributor IS DISTINCT FROM contributor AS by_other
  FROM ({EDIT_SURVIVAL_SQL}) s WHERE contributor IS NOT NULL
)
SELECT contributor, count(*) AS edits, count(*) FILTER (by_other) AS undone_edits,
       count(*) FILTER (by_other) / count(*) AS undone_share, median(survival_seconds) FILTER (by_other) AS median_survival_seconds
FROM e GROUP BY contributor
"""

# Groups of contributors who revert each other in circles, from all chains of reverts on an article.
EDIT_WAR_GROUPS_SQL = f"""
WITH RECURSIVE placed AS ({_PLACED}), undid AS (
  SELECT DISTINCT r.article_title AS t, r.contributor AS x, p.contributor AS y
  FROM ({_REVERTS}) r JOIN placed p ON p.article_title = r.article_title
   AND p.place < r.place AND p.place >= r.place - r.undone_edits AND p.contributor <> r.contributor
), chain AS (
  SELECT t, x, y FROM undid UNION SELECT c.t, c.x, u.y FROM chain c JOIN undid u ON c.t = u.t AND c.y = u.x
), grouped AS (
  SELECT a.t, a.x, min(a.y) AS group_name, count(*) AS members
  FROM chain a JOIN chain b ON a.t = b.t AND a.x = b.y AND a.y = b.x GROUP BY a.t, a.x
)
SELECT t AS article_title, x AS contributor, group_name, members FROM grouped WHERE members > 1
"""

# Edits, reverts and editors per month of the dump, without bots and anonymous editors.
MONTHLY_ACTIVITY_SQL = f"""
WITH e AS (
  SELECT contributor, strftime(saved_at, '%Y-%m') AS month, count(*) AS edits, sum({_revert('comment')}) AS reverts
  FROM ({_history('dump_lines')}) r
  WHERE contributor IS NOT NULL AND saved_at IS NOT NULL AND NOT regexp_matches(contributor, '[Bb]ot|^IP:') GROUP BY ALL
), f AS (SELECT *, min(month) OVER (PARTITION BY contributor) AS first_month FROM e)
SELECT month, CAST(sum(edits) AS BIGINT) AS edits, CAST(sum(reverts) AS BIGINT) AS reverts, count(*) AS editors,
       count(*) FILTER (edits >= 5) AS active_editors, count(*) FILTER (month = first_month) AS new_editors
FROM f GROUP BY month
"""


def _first_by_id(table: str) -> str:
    return f"""
SELECT * FROM (SELECT *, nullif(article_title, '') AS title, row_number() OVER (PARTITION BY revision_id ORDER BY source_file, rev_seq) AS copy
               FROM ({_history(table)}) x WHERE revision_id IS NOT NULL) y WHERE copy = 1
"""


# Revisions that differ between two exports, by a full outer join.
EXPORT_COMPARISON_SQL = f"""
WITH compared AS (
  SELECT coalesce(a.revision_id, b.revision_id) AS revision_id,
         CASE WHEN a.revision_id IS NULL THEN 'added' WHEN b.revision_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN b.revision_id IS NULL THEN a.title ELSE b.title END AS article_title,
         list_filter([CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
                      CASE WHEN a.contributor IS DISTINCT FROM b.contributor THEN 'contributor' END,
                      CASE WHEN a.comment IS DISTINCT FROM b.comment THEN 'comment' END,
                      CASE WHEN a.sha1 IS DISTINCT FROM b.sha1 THEN 'sha1' END], lambda f: f IS NOT NULL) AS fields
  FROM ({_first_by_id('dump_lines')}) a FULL JOIN ({_first_by_id('later_dump_lines')}) b ON a.revision_id = b.revision_id
)
SELECT revision_id, change, article_title, CASE WHEN change = 'changed' THEN fields ELSE [] END AS changed_fields
FROM compared WHERE change <> 'changed' OR len(fields) > 0
"""

# Stretches of puts that gave a cell the same value.
SERVING_HISTORY_SQL = """
WITH p AS (
  SELECT *, family || ':' || qualifier AS column_name, row_number() OVER cell AS place, lag(value) OVER cell AS held
  FROM cell_puts WINDOW cell AS (PARTITION BY row_key, family, qualifier ORDER BY seq)
), starts AS (SELECT * FROM p WHERE place = 1 OR held IS DISTINCT FROM value)
SELECT row_key, column_name, value, seq AS from_seq, lead(seq) OVER (PARTITION BY row_key, column_name ORDER BY seq) AS to_seq FROM starts
"""

# Edits of the article up to each live edit, counted anew for every live edit.
LIVE_CONTENTION_SQL = f"""
WITH dump AS (SELECT article_title, epoch_us(saved_at) AS us FROM ({_history('dump_lines')}) r WHERE saved_at IS NOT NULL),
live AS (SELECT rev_id, article_title, {_ESCAPED_TITLE} AS title, epoch_us(event_ts) AS us FROM ({FEED_DEDUP_SQL}) f WHERE article_title IS NOT NULL),
adding AS (
  SELECT article_title AS title, us, count(*) AS n FROM dump WHERE length(article_title) > 0 GROUP BY ALL
  UNION ALL SELECT title, us, count(*) FROM live WHERE us > coalesce((SELECT max(us) FROM dump), us - 1) GROUP BY ALL
), moments AS (
  SELECT m.title, m.us, CAST(coalesce(sum(n), 0) AS BIGINT) AS edit_count
  FROM (SELECT DISTINCT title, us FROM live) m LEFT JOIN adding a ON a.title = m.title AND a.us <= m.us GROUP BY ALL
)
SELECT rev_id, article_title, edit_count, CASE WHEN edit_count > 10000 THEN 'extreme' WHEN edit_count > 5000 THEN 'high'
       WHEN edit_count > 1000 THEN 'medium' WHEN edit_count > 0 THEN 'low' END AS tier
FROM live JOIN moments USING (title, us)
"""
