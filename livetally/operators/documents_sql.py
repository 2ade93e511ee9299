"""DuckDB statements that state what the row-level jobs return, over the
document collections registered as views under their names."""

from __future__ import annotations

from livetally.constants import CURRENCY_SYMBOLS, MEMBERSHIP_TENURE, TIER_BANDS, TIER_TEXT_LIMITS, TIERS
from livetally.operators.metrics_sql import EMOJI_SPAN, HISTORY, MASKED_MEMBERSHIP, REPLACEMENT, period_of

SALT = "ember-salt-41"  # that the statements below assume; a published job needs one of its own

UTC_TS = """timezone('UTC', "timestamp")"""

CLEAN = f"regexp_replace(message, {EMOJI_SPAN}, '{REPLACEMENT}', 'g')"

CONFORM_CHATS_SQL = f"""SELECT {UTC_TS} AS "timestamp", id, authorName, authorChannelId,
       {CLEAN} AS body, {MASKED_MEMBERSHIP} AS membership,
       isModerator, isVerified, isOwner, originVideoId AS videoId, originChannelId AS channelId
FROM (SELECT DISTINCT * FROM chat_docs) WHERE message IS NOT NULL"""

CONFORM_SUPERCHATS_SQL = f"""SELECT {UTC_TS} AS "timestamp", id, authorName, authorChannelId,
       CASE WHEN message IS NULL OR message = '' THEN NULL ELSE {CLEAN} END AS body,
       purchaseAmount::FLOAT AS amount, currency, color, significance::TINYINT AS significance,
       originVideoId AS videoId, originChannelId AS channelId
FROM (SELECT DISTINCT * FROM superchat_docs)"""

CONFORM_BANS_SQL = f"""SELECT {UTC_TS} AS "timestamp", channelId AS authorChannelId,
       originVideoId AS videoId, originChannelId AS channelId
FROM (SELECT DISTINCT * FROM ban_docs)"""

CONFORM_DELETIONS_SQL = f"""SELECT {UTC_TS} AS "timestamp", targetId AS id, retracted,
       originVideoId AS videoId, originChannelId AS channelId
FROM (SELECT DISTINCT * FROM deletion_docs)"""

MASK_OUTAGE_WINDOWS_SQL = f"""SELECT id, {UTC_TS} AS "timestamp", {MASKED_MEMBERSHIP} AS membership
FROM (SELECT DISTINCT * FROM chat_docs)"""

REPLACE_CUSTOM_EMOJI_SQL = f"""SELECT id, {CLEAN} AS body FROM (SELECT DISTINCT _id, id, message FROM chat_docs)"""

FLATTEN_MESSAGE_RUNS_SQL = f"""SELECT id, array_to_string(list_transform(runs, lambda r:
    CASE WHEN r.text IS NOT NULL THEN r.text
         WHEN r.emoji.isCustomEmoji IS NOT NULL THEN '{REPLACEMENT}'
         ELSE r.emoji.emojiId END), '') AS text
FROM message_runs"""

CONFORMED_SUPERCHATS_CTE = f"sc AS ({CONFORM_SUPERCHATS_SQL})"
CONFORMED_CHATS_CTE = f"ch AS ({CONFORM_CHATS_SQL})"

CONVERT_CURRENCY_SQL = f"""WITH {CONFORMED_SUPERCHATS_CTE}
SELECT sc.id, sc.currency, sc.amount, r.rate, round_even(sc.amount::DOUBLE * r.rate, 0)::BIGINT AS amountJPY
FROM sc LEFT JOIN rate_snapshot r ON sc.currency = r.currency"""


def _case(expr: str, pairs, cast: str = "") -> str:
    whens = " ".join(f"WHEN {expr} = {k!r} THEN {v!r}" if isinstance(k, str) else f"WHEN {expr} = {k} THEN {v!r}"
                     for k, v in pairs)
    return f"(CASE {whens} END){cast}"


NORMALIZE_CURRENCY_SQL = f"""SELECT currency, coalesce({_case('currency', CURRENCY_SYMBOLS.items())}, currency) AS code
FROM (SELECT DISTINCT currency FROM superchat_docs WHERE currency IS NOT NULL)"""

DECODE_TIER_SQL = f"""SELECT id, headerBackgroundColor,
       {_case('headerBackgroundColor', [(t[0], t[1]) for t in TIERS])} AS color,
       {_case('headerBackgroundColor', [(t[0], t[2]) for t in TIERS], '::TINYINT')} AS significance
FROM (SELECT DISTINCT _id, id, headerBackgroundColor FROM superchat_docs)"""

WEIGH_IMPACT_SQL = f"""WITH {CONFORMED_SUPERCHATS_CTE}
SELECT id, significance, {_case('significance', [(t[2], t[3]) for t in TIERS], '::TINYINT')} AS impact,
       length(body)::INTEGER AS bodylength
FROM sc"""

MEASURE_BODY_LENGTH_SQL = f"""WITH {CONFORMED_SUPERCHATS_CTE}
SELECT id, length(body)::INTEGER AS bodyLength FROM sc"""


def _band_level() -> str:
    whens = []
    for code, (bounds, top) in TIER_BANDS.items():
        uppers = list(bounds[1:]) + [None]
        for level, (lo, hi) in enumerate(zip(bounds, uppers), start=1):
            upper = f"amount < {hi}" if hi is not None else f"amount <= {top}"
            whens.append(f"WHEN currency = '{code}' AND amount >= {lo} AND {upper} THEN {level}")
    return "(CASE " + " ".join(whens) + " END)"


TIERED_CTE = f"""{CONFORMED_SUPERCHATS_CTE},
tiered AS (
  SELECT id, currency, amount, color, significance, {_band_level()}::TINYINT AS tierSignificance
  FROM sc WHERE currency IN ('JPY', 'USD')
),
named AS (
  SELECT *, {_case('tierSignificance', [(t[2], t[1]) for t in TIERS])} AS tierColor FROM tiered
)"""

TIER_BY_AMOUNT_SQL = f"""WITH {TIERED_CTE}
SELECT id, currency, amount, tierColor, tierSignificance FROM named"""

OVERLONG_SUPERCHATS_SQL = f"""WITH rows AS (
  SELECT DISTINCT _id, currency, purchaseAmount::FLOAT AS amount, coalesce(length({CLEAN}), 0)::INT AS bodyLength FROM superchat_docs
),
tiered AS (SELECT *, {_band_level()}::TINYINT AS tierSignificance FROM rows)
SELECT _id, currency, amount, tierSignificance, bodyLength, {list(TIER_TEXT_LIMITS)}[tierSignificance] AS maxLength
FROM tiered WHERE bodyLength > maxLength"""

TIER_CONSISTENCY_SQL = f"""WITH {TIERED_CTE}
SELECT id, currency, amount, color, significance, tierColor, tierSignificance FROM named
WHERE tierSignificance IS NULL OR color IS DISTINCT FROM tierColor
   OR significance IS DISTINCT FROM tierSignificance"""

CHECK_RATE_COVERAGE_SQL = """WITH c AS (
  SELECT currency, count(DISTINCT _id) AS documents FROM superchat_docs
  WHERE currency IS NOT NULL GROUP BY currency
)
SELECT c.currency, CASE WHEN r.currency IS NULL THEN 'no rate' ELSE 'zero rate' END AS reason,
       c.documents::BIGINT AS documents
FROM c LEFT JOIN rate_snapshot r ON c.currency = r.currency
WHERE r.currency IS NULL OR r.rate = 0"""

FLAG_MEMBERSHIP_SQL = f"""WITH {CONFORMED_CHATS_CTE}
SELECT id, membership, CASE WHEN membership = 'unknown' THEN NULL
                            WHEN membership = 'non-member' THEN false ELSE true END AS isMember
FROM ch"""


def _tenure(i: int) -> str:
    whens = " ".join(
        f"WHEN membership = '{label}' THEN {'NULL' if b[i] is None else b[i]}"
        for label, b in MEMBERSHIP_TENURE.items()
    )
    return f"(CASE {whens} END)::INTEGER"


MEMBERSHIP_TENURE_SQL = f"""WITH {CONFORMED_CHATS_CTE}
SELECT id, membership, {_tenure(0)} AS tenureFrom, {_tenure(1)} AS tenureTo FROM ch"""

FLAG_DELETED_SQL = f"""WITH {CONFORMED_CHATS_CTE},
d AS (SELECT DISTINCT targetId FROM deletion_docs WHERE retracted = false)
SELECT ch.id, d.targetId IS NOT NULL AS deleted_by_mod FROM ch LEFT JOIN d ON ch.id = d.targetId"""

FLAG_BANNED_SQL = f"""WITH {CONFORMED_CHATS_CTE},
b AS (SELECT DISTINCT channelId, originVideoId FROM ban_docs)
SELECT ch.id, b.channelId IS NOT NULL AS banned
FROM ch LEFT JOIN b ON ch.authorChannelId = b.channelId AND ch.videoId = b.originVideoId"""

FIRST_BAN_EVENTS_SQL = f"""WITH b AS ({CONFORM_BANS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY authorChannelId, videoId
                                   ORDER BY "timestamp" ASC NULLS LAST, channelId ASC NULLS LAST) AS rk FROM b)
SELECT "timestamp", authorChannelId, videoId, channelId FROM r WHERE rk = 1"""

FIRST_DELETION_EVENTS_SQL = f"""WITH d AS ({CONFORM_DELETIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" ASC NULLS LAST,
                                   retracted ASC NULLS LAST, videoId ASC NULLS LAST,
                                   channelId ASC NULLS LAST) AS rk FROM d)
SELECT "timestamp", id, retracted, videoId, channelId FROM r WHERE rk = 1"""

PSEUDONYMIZE_AUTHORS_SQL = f"""SELECT authorChannelId, sha1(authorChannelId || '{SALT}') AS hashed FROM (
  SELECT authorChannelId FROM chat_docs UNION SELECT authorChannelId FROM superchat_docs
  UNION SELECT channelId FROM ban_docs
) WHERE authorChannelId IS NOT NULL"""

VALIDATE_CHAT_DOCUMENTS_SQL = f"""WITH d AS (
  SELECT _id, count(*) AS copies,
         bool_or(message IS NULL) AS no_message,
         bool_or("timestamp" IS NULL OR id IS NULL OR authorChannelId IS NULL OR isModerator IS NULL
                 OR isVerified IS NULL OR isOwner IS NULL OR originVideoId IS NULL
                 OR originChannelId IS NULL) AS missing_field,
         bool_or(coalesce("timestamp" < {HISTORY}, false)) AS before_history
  FROM chat_docs GROUP BY _id
)
SELECT _id, 'repeated' AS problem, copies::BIGINT AS copies FROM d WHERE copies > 1
UNION ALL SELECT _id, 'no message', copies::BIGINT FROM d WHERE no_message
UNION ALL SELECT _id, 'missing field', copies::BIGINT FROM d WHERE missing_field
UNION ALL SELECT _id, 'before history', copies::BIGINT FROM d WHERE before_history"""

INSERTED = "to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT)"

LATE_DOCUMENT_COUNTS_SQL = f"""WITH d AS (
  SELECT 'chats' AS kind, _id, "timestamp" FROM chat_docs
  UNION ALL SELECT 'superchats', _id, "timestamp" FROM superchat_docs
  UNION ALL SELECT 'bans', _id, "timestamp" FROM ban_docs
  UNION ALL SELECT 'deletions', _id, "timestamp" FROM deletion_docs
),
p AS (
  SELECT DISTINCT kind, _id, {period_of('"timestamp"')} AS period,
         {period_of(INSERTED)} > {period_of('"timestamp"')} AS late
  FROM d WHERE "timestamp" IS NOT NULL
)
SELECT kind, period, count(*)::BIGINT AS documents, count(*) FILTER (WHERE late)::BIGINT AS late
FROM p GROUP BY kind, period"""

FIND_LABEL_OUTAGES_SQL = """WITH placed AS (
  SELECT row_number() OVER (ORDER BY "timestamp", _id) AS place, "timestamp" AS moment, (membership IS NOT NULL)::INT AS labelled
  FROM (SELECT DISTINCT _id, "timestamp", membership FROM chat_docs)
),
gaps AS (
  SELECT *, count(*) OVER ahead = 200 AND sum(labelled) OVER ahead < 10 AS gap FROM placed
  WINDOW ahead AS (ORDER BY place ROWS BETWEEN CURRENT ROW AND 199 FOLLOWING)
),
covered AS (
  SELECT *, coalesce(count_if(gap) OVER (ORDER BY place ROWS BETWEEN 199 PRECEDING AND 1 PRECEDING), 0) AS earlier FROM gaps
),
numbered AS (
  SELECT *, count_if(gap AND earlier = 0) OVER (ORDER BY place) AS outage FROM covered WHERE gap OR earlier > 0
)
SELECT timezone('UTC', min(moment)) AS outageStart, timezone('UTC', max(moment)) AS outageEnd, count(*) AS chats, sum(labelled)::BIGINT AS labelledChats
FROM numbered GROUP BY outage"""

REIDENTIFICATION_RISK_SQL = f"""WITH chats AS (
  SELECT DISTINCT _id, timezone('UTC', "timestamp") AS moment, {period_of('"timestamp"')} AS period, authorChannelId AS author,
         originVideoId, originChannelId, nullif({MASKED_MEMBERSHIP}, 'unknown') <> 'non-member' AS isMember, length({CLEAN}) AS bodyLength
  FROM chat_docs WHERE message IS NOT NULL AND "timestamp" >= {HISTORY}
),
cut AS (
  SELECT *, unnest(['millisecond', 'second', 'minute', 'hour', 'day']) AS precision FROM chats
),
seen AS (
  SELECT *, min(author) OVER same = max(author) OVER same AS exposed FROM cut
  WINDOW same AS (PARTITION BY precision, date_trunc(precision, moment), originVideoId, originChannelId, isMember, bodyLength)
)
SELECT period, precision, count(*) AS chats, count_if(exposed)::BIGINT AS exposedChats,
       count(DISTINCT author) AS chatters, count(DISTINCT author) FILTER (exposed) AS exposedChatters
FROM seen GROUP BY period, precision"""
