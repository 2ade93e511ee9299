"""DuckDB statements that state what the channel, roster and panel jobs
return, over the source tables registered as views under their names."""

from __future__ import annotations

from livetally.operators.metrics_sql import CHAT_STATS_SQL, JOIN_PERIOD_STATS_SQL

CHANNELS_SQL = """SELECT id AS channelId, name,
       coalesce(nullif(english_name, ''), name) AS englishName,
       coalesce(nullif(org, ''), 'Independents') AS affiliation,
       "group",
       coalesce(subscriber_count, 0)::INTEGER AS subscriptionCount,
       coalesce(video_count, 0)::INTEGER AS videoCount,
       photo
FROM channel_records"""

SELECT_ROSTER_SQL = f"""SELECT channelId, name, englishName, affiliation, coalesce("group", 'No Group') AS "group",
       subscriptionCount, videoCount, photo
FROM ({CHANNELS_SQL})
WHERE affiliation = 'Aurora' AND "group" IS DISTINCT FROM 'INACTIVE'
  AND channelId NOT IN (SELECT channelId FROM roster_exclusions)"""

LABEL_ROSTER_SQL = f"""SELECT *,
       CASE WHEN starts_with("group", 'Aurora Stars') THEN 'Male' ELSE 'Female' END AS sex,
       CASE WHEN starts_with("group", 'English') OR englishName = 'Iris Vale' THEN 'English'
            WHEN starts_with("group", 'Indonesia') THEN 'Indonesian'
            ELSE 'Japanese' END AS language
FROM ({SELECT_ROSTER_SQL})"""

CHANNEL_PANEL_SQL = f"""WITH l AS ({LABEL_ROSTER_SQL}), st AS ({JOIN_PERIOD_STATS_SQL})
SELECT l.channelId, l.name, l.englishName, l.affiliation, l."group", l.subscriptionCount, l.videoCount,
       l.photo, st.period, st.chats, st.memberChats, st.uniqueChatters, st.uniqueMembers,
       st.bannedChatters, st.deletedChats, st.superChats, st.uniqueSuperChatters, st.totalSC,
       st.averageSC, st.totalMessageLength, st.averageMessageLength, st.mostFrequentCurrency,
       st.mostFrequentColor, l.sex, l.language
FROM l LEFT JOIN st ON l.channelId = st.channelId"""


def _first(column: str, last: bool = False) -> str:
    fn = "last_value" if last else "first_value"
    return (f"{fn}({column} IGNORE NULLS) OVER (PARTITION BY englishName ORDER BY channelId, period NULLS LAST "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f_{column.strip(chr(34))}")


_FIRSTS = ["subscriptionCount", "videoCount", "affiliation", '"group"', "name", "sex", "language", "photo"]

CREATOR_ROLLUP_SQL = f"""WITH p AS ({CHANNEL_PANEL_SQL}),
w AS (SELECT *, {', '.join(_first(c) for c in _FIRSTS)}, {_first('averageSC', last=True)} FROM p),
r AS (
  SELECT englishName,
         any_value(f_subscriptionCount) AS subscriptionCount, any_value(f_videoCount) AS videoCount,
         coalesce(sum(chats), 0)::BIGINT AS chats, avg(uniqueChatters)::DOUBLE AS uniqueChatters,
         avg(bannedChatters)::DOUBLE AS bannedChatters, coalesce(sum(deletedChats), 0)::BIGINT AS deletedChats,
         coalesce(sum(superChats), 0)::BIGINT AS superChats,
         avg(uniqueSuperChatters)::DOUBLE AS uniqueSuperChatters,
         coalesce(sum(totalSC), 0)::BIGINT AS totalSC, any_value(f_averageSC) AS averageSC,
         any_value(f_affiliation) AS affiliation, any_value(f_group) AS "group", any_value(f_name) AS name,
         any_value(f_sex) AS sex, any_value(f_language) AS language, any_value(f_photo) AS photo
  FROM w GROUP BY englishName
)
SELECT *, CASE WHEN uniqueChatters IS NULL OR uniqueChatters = 0 THEN NULL
               ELSE chats / uniqueChatters END AS chatCountPerUser
FROM r"""

TOP_CREATOR_PER_GROUP_SQL = f"""SELECT "group", englishName, uniqueChatters FROM (
  SELECT *, row_number() OVER (PARTITION BY "group" ORDER BY uniqueChatters DESC NULLS LAST, englishName) AS rk
  FROM ({CREATOR_ROLLUP_SQL})
) WHERE rk = 1"""

SPLIT_COHORTS_SQL = f"""WITH m AS (SELECT * FROM ({CHANNEL_PANEL_SQL}) WHERE period = '2022-06')
SELECT 'English' AS cohort, channelId, englishName, "group", subscriptionCount, uniqueChatters
FROM m WHERE contains("group", 'English')
UNION ALL
SELECT 'Indonesia', channelId, englishName, "group", subscriptionCount, uniqueChatters
FROM m WHERE contains("group", 'Indonesia')
UNION ALL
SELECT 'Japanese', channelId, englishName, "group", subscriptionCount, uniqueChatters
FROM m WHERE NOT contains("group", 'English') AND NOT contains("group", 'Indonesia')"""

POPULATION_HIGHLIGHTS_SQL = f"""SELECT channelId, englishName, subscriptionCount, uniqueChatters,
       subscriptionCount::VARCHAR || ' Subs' AS label
FROM ({CHANNEL_PANEL_SQL}) WHERE period = '2022-06' AND uniqueChatters > 40600"""

QUICKLOOK_PREVIEW_SQL = f"""SELECT (row_number() OVER (ORDER BY period, channelId))::INTEGER AS rank, *
FROM ({CHAT_STATS_SQL}) ORDER BY period, channelId LIMIT 20"""
