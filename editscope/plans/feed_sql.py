"""Reference SQL (DuckDB dialect) stating what the feed and lambda jobs return."""

from __future__ import annotations

from editscope.plans.dump_sql import (
    DUMP_EDIT_COUNTS_SQL,
    clean_sql,
    edit_distribution_sql,
    storm_candidates_sql,
    suspicious_sql,
    tier_counts_sql,
)

FEED_COLUMN_LIST = (
    "feed_offset, event_ts, received_ts, rev_id, page_id, article_title, "
    "username, user_id, ip, comment, is_minor"
)

# First delivery of every revision.
FEED_DEDUP_SQL = f"""
SELECT {FEED_COLUMN_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY feed_offset) AS copy_rank FROM revision_feed
) r WHERE copy_rank = 1
"""

# Distinct revisions per non-NULL title.
FEED_ARTICLE_COUNTS_SQL = """
SELECT article_title, CAST(count(DISTINCT rev_id) AS BIGINT) AS edit_count
FROM revision_feed WHERE article_title IS NOT NULL GROUP BY article_title
"""

# Distinct revisions and distinct reverting revisions per contributor.
FEED_CONTRIBUTOR_STATS_SQL = """
WITH f AS (
  SELECT coalesce(username, 'IP:' || ip) AS contributor, rev_id,
         CASE WHEN contains(lower(comment), 'revert') OR contains(lower(comment), 'rv ') THEN 1 ELSE 0 END AS is_revert
  FROM revision_feed
)
SELECT contributor, CAST(count(DISTINCT rev_id) AS BIGINT) AS edits,
       CAST(count(DISTINCT CASE WHEN is_revert = 1 THEN rev_id END) AS BIGINT) AS reverts
FROM f WHERE contributor IS NOT NULL GROUP BY contributor
"""

FEED_CLEAN_CONTRIBUTORS_SQL = clean_sql(FEED_CONTRIBUTOR_STATS_SQL)
FEED_SUSPICIOUS_ACCOUNTS_SQL = suspicious_sql(FEED_CLEAN_CONTRIBUTORS_SQL)
FEED_TIER_COUNTS_SQL = tier_counts_sql(FEED_ARTICLE_COUNTS_SQL)
FEED_EDIT_DISTRIBUTION_SQL = edit_distribution_sql(FEED_ARTICLE_COUNTS_SQL)
FEED_STORM_SQL = storm_candidates_sql(FEED_ARTICLE_COUNTS_SQL)

# Every failing record with its first failing reason.
FEED_VALIDATION_SQL = """
SELECT feed_offset, rev_id, reason FROM (
  SELECT feed_offset, rev_id,
         CASE WHEN copy_no > 1 THEN 'repeat'
              WHEN feed_offset > first_offset THEN 'retry'
              WHEN article_title IS NULL THEN 'no_title'
              WHEN username IS NULL AND ip IS NULL THEN 'no_contributor'
              WHEN epoch_us(received_ts) > epoch_us(event_ts) + 3600000000 THEN 'late' END AS reason
  FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_offset) AS copy_no,
           min(feed_offset) OVER (PARTITION BY rev_id) AS first_offset
    FROM revision_feed
  ) r
) j WHERE reason IS NOT NULL
"""

_ESCAPED_TITLE = (
    "replace(replace(replace(replace(article_title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"
)

# Dump counts plus distinct feed revisions saved after the dump's latest timestamp.
LAMBDA_ARTICLE_COUNTS_SQL = f"""
WITH cutoff AS (
  SELECT max(epoch_us(strptime(regexp_extract(line, '<timestamp>(.*?)</timestamp>', 1), '%Y-%m-%dT%H:%M:%SZ'))) AS us
  FROM dump_lines WHERE regexp_matches(line, '<timestamp>(.*?)</timestamp>')
), speed AS (
  SELECT {_ESCAPED_TITLE} AS article_title, CAST(count(DISTINCT rev_id) AS BIGINT) AS edit_count
  FROM revision_feed, cutoff
  WHERE article_title IS NOT NULL AND epoch_us(event_ts) > cutoff.us
  GROUP BY 1
), both_views AS (
  SELECT article_title, edit_count FROM ({DUMP_EDIT_COUNTS_SQL}) b
  UNION ALL SELECT article_title, edit_count FROM speed
)
SELECT article_title, CAST(sum(edit_count) AS BIGINT) AS edit_count FROM both_views GROUP BY article_title
"""

LAMBDA_STORM_CANDIDATES_SQL = f"""
SELECT article_title, edit_count FROM ({LAMBDA_ARTICLE_COUNTS_SQL}) l WHERE edit_count > 1000
"""
LAMBDA_TIER_COUNTS_SQL = tier_counts_sql(LAMBDA_ARTICLE_COUNTS_SQL)

# Distinct revisions per title and UTC event hour, counting records received
# at most two hours after the hour's end.
HOURLY_EDIT_COUNTS_SQL = """
WITH f AS (
  SELECT article_title, rev_id, epoch_us(received_ts) AS rcv,
         (epoch_us(event_ts) // 3600000000) * 3600000000 AS ws
  FROM revision_feed WHERE article_title IS NOT NULL
)
SELECT article_title, make_timestamp(ws) AS window_start, CAST(count(DISTINCT rev_id) AS BIGINT) AS edit_count
FROM f WHERE rcv <= ws + 3 * 3600000000
GROUP BY article_title, ws
"""
