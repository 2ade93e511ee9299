"""DuckDB statements that state what the edition jobs return with their
default parameters, over the source tables registered as views under their
names."""

from __future__ import annotations

from livetally.operators.documents_sql import (
    CONFORM_BANS_SQL,
    CONFORM_CHATS_SQL,
    CONFORM_DELETIONS_SQL,
    CONFORM_SUPERCHATS_SQL,
    SALT,
)
from livetally.operators.metrics_sql import CHAT_STATS_SQL, SUPERCHAT_STATS_SQL

# History start as a UTC timestamp without zone, as conformed rows carry it.
HISTORY_TS = "TIMESTAMP '2021-01-15 05:15:33.293'"


def _months(sql: str, lo: str, hi: str) -> str:
    """Conformed rows in [lo, hi) with their month."""
    return f"""SELECT *, strftime("timestamp", '%Y-%m') AS period FROM ({sql})
WHERE "timestamp" >= TIMESTAMP '{lo}' AND "timestamp" < TIMESTAMP '{hi}'"""


def _history(sql: str) -> str:
    return f"""SELECT *, strftime("timestamp", '%Y-%m') AS period FROM ({sql}) WHERE "timestamp" >= {HISTORY_TS}"""


INGEST_CHAT_MONTHS_SQL = _months(CONFORM_CHATS_SQL, "2022-08-01", "2022-10-01")

INGEST_SUPERCHAT_MONTHS_SQL = _months(CONFORM_SUPERCHATS_SQL, "2022-08-01", "2022-10-01")

INGEST_MODERATION_SNAPSHOTS_SQL = f"""SELECT 'ban_events' AS target, count(*)::BIGINT AS "rows" FROM ({CONFORM_BANS_SQL})
UNION ALL SELECT 'deletion_events', count(*)::BIGINT FROM ({CONFORM_DELETIONS_SQL})"""

REFRESH_MONTHS_SQL = f"""WITH m AS (SELECT * FROM (VALUES ('2022-09'), ('2022-10')) v(period)),
c AS (SELECT period, count(*) AS n FROM ({_months(CONFORM_CHATS_SQL, "2022-09-01", "2022-11-01")}) GROUP BY period),
s AS (SELECT period, count(*) AS n FROM ({_months(CONFORM_SUPERCHATS_SQL, "2022-09-01", "2022-11-01")})
      GROUP BY period)
SELECT 'chats' AS target, m.period, coalesce(c.n, 0)::BIGINT AS "rows" FROM m LEFT JOIN c USING (period)
UNION ALL SELECT 'superchats', m.period, coalesce(s.n, 0)::BIGINT FROM m LEFT JOIN s USING (period)
UNION ALL SELECT 'ban_events', NULL, count(*)::BIGINT FROM ({CONFORM_BANS_SQL})
UNION ALL SELECT 'deletion_events', NULL, count(*)::BIGINT FROM ({CONFORM_DELETIONS_SQL})"""

PROMOTE_COMPLETE_EDITION_SQL = f"""SELECT * FROM ({_history(CONFORM_CHATS_SQL)})
WHERE period IN ('2022-04', '2022-05', '2022-06')"""

SCAN_PERIODS_SQL = f"""SELECT period, authorChannelId, channelId, membership FROM ({_history(CONFORM_CHATS_SQL)})
WHERE period IN ('2022-01', '2022-02', '2022-03')"""

PUBLISH_CHATS_SQL = f"""SELECT "timestamp", sha1(authorChannelId || '{SALT}') AS authorChannelId, videoId, channelId,
       CASE WHEN membership = 'unknown' THEN NULL WHEN membership = 'non-member' THEN false ELSE true END
         AS isMember,
       coalesce(length(body), 0)::INTEGER AS bodyLength
FROM ({CONFORM_CHATS_SQL}) WHERE "timestamp" >= {HISTORY_TS}"""

PUBLISH_SUPERCHATS_SQL = f"""SELECT "timestamp", amount, currency, significance,
       sha1(authorChannelId || '{SALT}') AS authorChannelId, videoId, channelId,
       coalesce(length(body), 0)::BIGINT AS bodylength
FROM ({CONFORM_SUPERCHATS_SQL}) WHERE "timestamp" >= {HISTORY_TS}"""

PUBLISH_BANS_SQL = f"""SELECT "timestamp", sha1(authorChannelId || '{SALT}') AS authorChannelId, videoId, channelId
FROM ({CONFORM_BANS_SQL})"""

PUBLISH_DELETIONS_SQL = CONFORM_DELETIONS_SQL

_COUNTS = f"""SELECT 'chats' AS target, count(*)::BIGINT AS "rows" FROM ({_history(CONFORM_CHATS_SQL)})
UNION ALL SELECT 'superchats', count(*)::BIGINT FROM ({_history(CONFORM_SUPERCHATS_SQL)})
UNION ALL SELECT 'ban_events', count(*)::BIGINT FROM ({CONFORM_BANS_SQL})
UNION ALL SELECT 'deletion_events', count(*)::BIGINT FROM ({CONFORM_DELETIONS_SQL})"""

PUBLISH_STANDARD_EDITION_SQL = _COUNTS

BUILD_EDITIONS_SQL = f"""WITH t AS ({_COUNTS})
SELECT e.edition, t.target, t."rows" FROM t, (VALUES ('raw'), ('complete'), ('standard')) e(edition)
UNION ALL SELECT 'elements', 'channels', count(*)::BIGINT FROM channel_records
UNION ALL SELECT 'elements', 'chat_stats', count(*)::BIGINT FROM ({CHAT_STATS_SQL})
UNION ALL SELECT 'elements', 'superchat_stats', count(*)::BIGINT FROM ({SUPERCHAT_STATS_SQL})"""


# Months whose start is before 2022-06-10T12:00Z (now minus one month), the
# first one starting at the history start.
SCAN_MONTH_RANGE_SQL = f"""WITH m AS (
  SELECT strftime(s, '%Y-%m') AS period, greatest(s, {HISTORY_TS}) AS lo, s + INTERVAL 1 MONTH AS hi
  FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-06-01', INTERVAL 1 MONTH) g(s)
)
SELECT m.period, m.lo, m.hi, count(d._id)::BIGINT AS documents
FROM m LEFT JOIN chat_docs d
  ON timezone('UTC', d."timestamp") >= m.lo AND timezone('UTC', d."timestamp") < m.hi
GROUP BY m.period, m.lo, m.hi"""

STATS_FROM_STANDARD_SQL = CHAT_STATS_SQL
