"""DuckDB statements that state what the metric jobs return, over the
document collections registered as views under their names. The tests run
them next to the Spark jobs and compare the results."""

from __future__ import annotations


def period_of(ts: str) -> str:
    """UTC month 'YYYY-MM' of a TIMESTAMPTZ expression."""
    return f"strftime(timezone('UTC', {ts}), '%Y-%m')"


HISTORY = "TIMESTAMPTZ '2021-01-15 05:15:33.293+00'"

MASKED_MEMBERSHIP = """CASE WHEN "timestamp" < TIMESTAMPTZ '2021-03-13 21:23:14+00'
      OR ("timestamp" >= TIMESTAMPTZ '2022-01-20 23:47:21.029+00'
          AND "timestamp" < TIMESTAMPTZ '2022-01-22 06:07:07.305+00')
    THEN 'unknown' ELSE coalesce(membership, 'non-member') END"""

# Conformed chats in history, one row per document, with their month.
HISTORY_CHATS_CTE = f"""hchats AS (
  SELECT DISTINCT _id, originChannelId AS channelId, {period_of('"timestamp"')} AS period,
         authorChannelId, {MASKED_MEMBERSHIP} AS membership
  FROM chat_docs
  WHERE message IS NOT NULL AND "timestamp" >= {HISTORY}
)"""

IS_MEMBER = "membership IS DISTINCT FROM 'non-member' AND membership IS DISTINCT FROM 'unknown'"

CHAT_ACTIVITY_SQL = f"""WITH {HISTORY_CHATS_CTE}
SELECT channelId, period, count(*)::BIGINT AS chats,
       count(DISTINCT authorChannelId)::BIGINT AS uniqueChatters
FROM hchats GROUP BY channelId, period"""

MEMBER_ACTIVITY_SQL = f"""WITH {HISTORY_CHATS_CTE}
SELECT channelId, period,
       count(*) FILTER (WHERE {IS_MEMBER})::BIGINT AS memberChats,
       count(DISTINCT authorChannelId) FILTER (WHERE {IS_MEMBER})::BIGINT AS uniqueMembers
FROM hchats GROUP BY channelId, period"""

BANNED_CHATTER_COUNTS_SQL = f"""SELECT originChannelId AS channelId, {period_of('"timestamp"')} AS period,
       count(DISTINCT channelId)::BIGINT AS bannedChatters
FROM ban_docs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""

DELETED_CHAT_COUNTS_SQL = f"""SELECT originChannelId AS channelId, {period_of('"timestamp"')} AS period,
       count(DISTINCT targetId)::BIGINT AS deletedChats
FROM deletion_docs WHERE "timestamp" IS NOT NULL AND retracted = false GROUP BY 1, 2"""

CHAT_STATS_SQL = f"""WITH {HISTORY_CHATS_CTE},
act AS (
  SELECT channelId, period, count(*) AS chats,
         count(*) FILTER (WHERE {IS_MEMBER}) AS memberChats,
         count(DISTINCT authorChannelId) AS uniqueChatters,
         count(DISTINCT authorChannelId) FILTER (WHERE {IS_MEMBER}) AS uniqueMembers
  FROM hchats GROUP BY channelId, period
),
bans AS ({BANNED_CHATTER_COUNTS_SQL}),
dels AS ({DELETED_CHAT_COUNTS_SQL})
SELECT a.channelId, a.period, a.chats::BIGINT AS chats, a.memberChats::BIGINT AS memberChats,
       a.uniqueChatters::BIGINT AS uniqueChatters, a.uniqueMembers::BIGINT AS uniqueMembers,
       coalesce(b.bannedChatters, 0)::BIGINT AS bannedChatters,
       coalesce(d.deletedChats, 0)::BIGINT AS deletedChats
FROM act a
LEFT JOIN bans b ON a.channelId = b.channelId AND a.period = b.period
LEFT JOIN dels d ON a.channelId = d.channelId AND a.period = d.period"""

# Custom-emoji span and its replacement character, as in the Spark jobs.
EMOJI_SPAN = "'\ufff9[^\\n]+?\ufffb'"
REPLACEMENT = "\ufffd"

# Conformed paid messages in history, one row per document, with yen.
PRICED_SUPERCHATS_CTE = f"""hsc AS (
  SELECT DISTINCT _id, originChannelId AS channelId, {period_of('"timestamp"')} AS period,
         authorChannelId, purchaseAmount::FLOAT AS amount, s.currency, color,
         CASE WHEN message IS NULL OR message = '' THEN NULL
              ELSE regexp_replace(message, {EMOJI_SPAN}, '{REPLACEMENT}', 'g') END AS body
  FROM superchat_docs s
  WHERE "timestamp" >= {HISTORY}
),
priced AS (
  SELECT h.*, r.rate, length(body) AS bodyLength,
         round_even(amount::DOUBLE * r.rate, 0)::BIGINT AS amountJPY
  FROM hsc h LEFT JOIN rate_snapshot r ON h.currency = r.currency
)"""

SUPERCHAT_TOTALS_SQL = f"""WITH {PRICED_SUPERCHATS_CTE}
SELECT channelId, period, count(*)::BIGINT AS superChats,
       count(DISTINCT authorChannelId)::BIGINT AS uniqueSuperChatters,
       sum(amountJPY)::BIGINT AS totalSC, avg(amountJPY)::DOUBLE AS averageSC,
       sum(bodyLength)::BIGINT AS totalMessageLength, avg(bodyLength)::DOUBLE AS averageMessageLength
FROM priced GROUP BY channelId, period"""


def _mode_cte(name: str, column: str) -> str:
    return f"""{name} AS (
  SELECT channelId, period, {column} AS v,
         row_number() OVER (PARTITION BY channelId, period ORDER BY count(*) DESC, {column}) AS rk
  FROM hsc WHERE {column} IS NOT NULL GROUP BY channelId, period, {column}
)"""


MOST_FREQUENT_SQL = f"""WITH {PRICED_SUPERCHATS_CTE},
{_mode_cte('cur', 'currency')},
{_mode_cte('col', 'color')},
keys AS (SELECT DISTINCT channelId, period FROM hsc)
SELECT k.channelId, k.period, cur.v AS mostFrequentCurrency, col.v AS mostFrequentColor
FROM keys k
LEFT JOIN cur ON cur.channelId = k.channelId AND cur.period = k.period AND cur.rk = 1
LEFT JOIN col ON col.channelId = k.channelId AND col.period = k.period AND col.rk = 1"""

SUPERCHAT_STATS_SQL = f"""WITH {PRICED_SUPERCHATS_CTE},
{_mode_cte('cur', 'currency')},
{_mode_cte('col', 'color')},
agg AS (
  SELECT channelId, period, count(*) AS superChats,
         count(DISTINCT authorChannelId) AS uniqueSuperChatters,
         sum(amountJPY) AS yen, count(amountJPY) AS priced,
         sum(bodyLength) AS len, count(bodyLength) AS texts
  FROM priced GROUP BY channelId, period
)
SELECT a.channelId, a.period, a.superChats::BIGINT AS superChats,
       a.uniqueSuperChatters::BIGINT AS uniqueSuperChatters,
       coalesce(a.yen, 0)::BIGINT AS totalSC,
       coalesce(trunc(a.yen / nullif(a.priced, 0)), 0)::BIGINT AS averageSC,
       coalesce(a.len, 0)::BIGINT AS totalMessageLength,
       coalesce(trunc(a.len / nullif(a.texts, 0)), 0)::BIGINT AS averageMessageLength,
       cur.v AS mostFrequentCurrency, col.v AS mostFrequentColor
FROM agg a
LEFT JOIN cur ON cur.channelId = a.channelId AND cur.period = a.period AND cur.rk = 1
LEFT JOIN col ON col.channelId = a.channelId AND col.period = a.period AND col.rk = 1"""

JOIN_PERIOD_STATS_SQL = f"""WITH c AS ({CHAT_STATS_SQL}), s AS ({SUPERCHAT_STATS_SQL})
SELECT c.*, coalesce(s.superChats, 0)::BIGINT AS superChats,
       coalesce(s.uniqueSuperChatters, 0)::BIGINT AS uniqueSuperChatters,
       coalesce(s.totalSC, 0)::BIGINT AS totalSC, coalesce(s.averageSC, 0)::BIGINT AS averageSC,
       coalesce(s.totalMessageLength, 0)::BIGINT AS totalMessageLength,
       coalesce(s.averageMessageLength, 0)::BIGINT AS averageMessageLength,
       s.mostFrequentCurrency, s.mostFrequentColor
FROM c LEFT JOIN s ON c.channelId = s.channelId AND c.period = s.period"""

COUNT_EVENTS_SQL = f"""WITH d AS (
  SELECT 'chats' AS kind, _id, "timestamp" FROM chat_docs
  UNION ALL SELECT 'superchats', _id, "timestamp" FROM superchat_docs
  UNION ALL SELECT 'bans', _id, "timestamp" FROM ban_docs
  UNION ALL SELECT 'deletions', _id, "timestamp" FROM deletion_docs
)
SELECT kind, {period_of('"timestamp"')} AS period, count(DISTINCT _id)::BIGINT AS documents,
       count(*)::BIGINT AS "rows"
FROM d GROUP BY 1, 2"""

ASSIGN_PERIOD_SQL = f"""SELECT DISTINCT _id, timezone('UTC', "timestamp") AS "timestamp",
       {period_of('"timestamp"')} AS period
FROM deletion_docs"""

# Distinct member keys, matched with the same channel and author one calendar
# month later.
MEMBER_RETENTION_SQL = f"""WITH {HISTORY_CHATS_CTE},
m AS (SELECT DISTINCT channelId, period, authorChannelId FROM hchats
      WHERE {IS_MEMBER} AND authorChannelId IS NOT NULL)
SELECT a.channelId, a.period, count(*)::BIGINT AS members,
       count(b.authorChannelId)::BIGINT AS retainedNextMonth
FROM m a LEFT JOIN m b
  ON a.channelId = b.channelId AND a.authorChannelId = b.authorChannelId
 AND strftime(strptime(a.period || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') = b.period
GROUP BY a.channelId, a.period"""

REVENUE_BY_CURRENCY_SQL = f"""WITH {PRICED_SUPERCHATS_CTE}
SELECT channelId, period, currency, count(*)::BIGINT AS superChats,
       count(*) FILTER (WHERE amountJPY IS NULL OR rate = 0)::BIGINT AS unpriced,
       coalesce(sum(amountJPY), 0)::BIGINT AS totalJPY
FROM priced GROUP BY channelId, period, currency"""

# Chats in history with their first dated, non-retracted deletion.
MODERATION_RESPONSE_TIME_SQL = f"""WITH c AS (SELECT DISTINCT id, "timestamp", originChannelId AS channelId, {period_of('"timestamp"')} AS period
      FROM chat_docs WHERE message IS NOT NULL AND "timestamp" >= {HISTORY}),
d AS (SELECT targetId AS id, min("timestamp") AS deletedAt FROM deletion_docs
      WHERE "timestamp" IS NOT NULL AND retracted = false GROUP BY targetId),
j AS (SELECT c.channelId, c.period,
             (epoch_us(d.deletedAt) - epoch_us(c."timestamp")) / 60000000.0 AS minutes
      FROM c JOIN d USING (id))
SELECT channelId, period, count(*)::BIGINT AS deletedChats,
       quantile_cont(minutes, 0.5)::DOUBLE AS medianMinutes, max(minutes)::DOUBLE AS maxMinutes
FROM j GROUP BY channelId, period"""
