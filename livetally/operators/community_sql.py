"""DuckDB statements that state what the community jobs return, over the
document collections registered as views under their names."""

from __future__ import annotations

import string

from livetally.operators.documents_sql import CLEAN
from livetally.operators.language import NO_SCRIPT, SCRIPTS
from livetally.operators.metrics_sql import HISTORY, MASKED_MEMBERSHIP, PRICED_SUPERCHATS_CTE, period_of

UTC = "timezone('UTC', {})"

CHATS_CTE = f"""chats AS (
  SELECT DISTINCT _id, "timestamp", originChannelId AS channelId, originVideoId AS videoId, authorChannelId,
         {MASKED_MEMBERSHIP} AS membership, {period_of('"timestamp"')} AS period
  FROM chat_docs WHERE message IS NOT NULL AND "timestamp" >= {HISTORY}
)"""

SIMILAR_CHANNELS_SQL = f"""WITH {CHATS_CTE},
visits AS (SELECT DISTINCT channelId, authorChannelId FROM chats),
sizes AS (SELECT channelId, count(*) AS audience FROM visits GROUP BY channelId),
pairs AS (
  SELECT a.channelId, b.channelId AS similarChannelId, count(*) AS shared
  FROM visits a JOIN visits b ON a.authorChannelId = b.authorChannelId AND a.channelId <> b.channelId
  GROUP BY 1, 2
),
scored AS (
  SELECT p.*, shared / (x.audience + y.audience - shared) AS similarity
  FROM pairs p JOIN sizes x ON x.channelId = p.channelId JOIN sizes y ON y.channelId = p.similarChannelId
)
SELECT channelId, row_number() OVER (PARTITION BY channelId ORDER BY similarity DESC, similarChannelId)::INT AS rank,
       similarChannelId, shared AS sharedChatters, similarity
FROM scored QUALIFY rank <= 10"""

STREAM_HIGHLIGHTS_SQL = f"""WITH {CHATS_CTE},
spans AS (
  SELECT *, count(*) OVER (PARTITION BY channelId, videoId ORDER BY "timestamp"
    RANGE BETWEEN CURRENT ROW AND INTERVAL 299999999 MICROSECONDS FOLLOWING) AS within
  FROM chats
),
peaks AS (
  SELECT channelId, videoId, count(*) AS chats, min("timestamp") AS firstChat, max("timestamp") AS lastChat,
         max(within) AS peakChats
  FROM spans GROUP BY channelId, videoId
),
starts AS (
  SELECT channelId, videoId, min("timestamp") AS peakStart FROM spans JOIN peaks USING (channelId, videoId)
  WHERE within = peakChats GROUP BY channelId, videoId
)
SELECT channelId, videoId, any_value(p.chats) AS chats, {UTC.format('any_value(firstChat)')} AS firstChat,
       {UTC.format('any_value(lastChat)')} AS lastChat, {UTC.format('any_value(peakStart)')} AS peakStart,
       any_value(peakChats) AS peakChats, count(DISTINCT authorChannelId) AS peakChatters
FROM chats c JOIN peaks p USING (channelId, videoId) JOIN starts s USING (channelId, videoId)
WHERE c."timestamp" >= peakStart AND c."timestamp" < peakStart + INTERVAL 5 MINUTES
GROUP BY channelId, videoId"""

MEMBERSHIP_CHANGES_SQL = f"""WITH {CHATS_CTE},
known AS (
  SELECT *, lag(membership) OVER (PARTITION BY channelId, authorChannelId ORDER BY "timestamp", _id) AS before
  FROM chats WHERE membership <> 'unknown'
)
SELECT _id, channelId, authorChannelId, {UTC.format('"timestamp"')} AS changedAt, before AS previousMembership, membership,
       CASE WHEN before = 'non-member' THEN 'joined' WHEN membership = 'non-member' THEN 'left' ELSE 'moved' END AS change
FROM known WHERE before <> membership"""

VIEWER_LIFETIME_VALUE_SQL = f"""WITH {CHATS_CTE}, {PRICED_SUPERCHATS_CTE},
events AS (
  SELECT channelId, authorChannelId, period FROM chats
  UNION ALL SELECT channelId, authorChannelId, period FROM priced
),
viewers AS (SELECT channelId, authorChannelId, min(period) AS cohort FROM events GROUP BY ALL),
sizes AS (SELECT channelId, cohort, count(*) AS viewers FROM viewers GROUP BY ALL)
SELECT channelId, cohort, datediff('month', (cohort || '-01')::DATE, (period || '-01')::DATE)::INT AS age,
       any_value(viewers) AS viewers, count(DISTINCT authorChannelId) AS payers, count(*) AS superChats,
       coalesce(sum(amountJPY), 0)::BIGINT AS totalSC
FROM priced JOIN viewers USING (channelId, authorChannelId) JOIN sizes USING (channelId, cohort)
GROUP BY ALL"""

BODIES_CTE = f"""bodies AS (
  SELECT DISTINCT _id, originChannelId AS channelId, authorChannelId, {period_of('"timestamp"')} AS period, {CLEAN} AS body
  FROM chat_docs WHERE message IS NOT NULL AND "timestamp" >= {HISTORY}
)"""

_SCRIPT_CASE = " ".join(f"WHEN regexp_matches(body, '{pattern}') THEN {place}" for place, pattern in enumerate(SCRIPTS.values()))
_SCRIPT_NAMES = ", ".join(f"'{name}'" for name in SCRIPTS)

AUDIENCE_LANGUAGES_SQL = f"""WITH {BODIES_CTE},
written AS (SELECT *, CASE {_SCRIPT_CASE} END AS place FROM bodies),
viewers AS (
  SELECT authorChannelId, place FROM written WHERE place IS NOT NULL GROUP BY authorChannelId, place
  QUALIFY row_number() OVER (PARTITION BY authorChannelId ORDER BY count(*) DESC, place) = 1
)
SELECT channelId, period, coalesce([{_SCRIPT_NAMES}][v.place + 1], '{NO_SCRIPT}') AS script,
       count(DISTINCT w.authorChannelId) AS chatters, count(*) AS chats
FROM written w LEFT JOIN viewers v USING (authorChannelId) GROUP BY ALL"""

# The characters of the Unicode property White_Space.
WHITE_SPACE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CHANNEL_CATCHPHRASES_SQL = f"""WITH {BODIES_CTE},
used AS (
  SELECT DISTINCT channelId, authorChannelId,
         unnest(regexp_split_to_array(translate(body, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{WHITE_SPACE}')) AS phrase
  FROM bodies
),
phrases AS (SELECT channelId, phrase, count(*) AS a FROM used WHERE phrase <> '' GROUP BY ALL),
counted AS (
  SELECT *, sum(a) OVER (PARTITION BY phrase) - a AS b, sum(a) OVER (PARTITION BY channelId) AS c,
         sum(a) OVER () - sum(a) OVER (PARTITION BY channelId) AS d
  FROM phrases
),
scored AS (
  SELECT *, 2 * (a * ln(a / (c * ((a + b) / (c + d)))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * ((a + b) / (c + d)))) END) AS keyness
  FROM counted WHERE a * d > b * c
)
SELECT channelId, row_number() OVER (PARTITION BY channelId ORDER BY keyness DESC, phrase)::INT AS rank, phrase,
       a AS chatters, b::BIGINT AS otherChatters, keyness
FROM scored QUALIFY rank <= 20"""
