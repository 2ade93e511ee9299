"""Declared schemas of the document exports and of every stored table."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "int": T.IntegerType(),
    "tinyint": T.ByteType(),
    "bigint": T.LongType(),
}


def flat_schema(spec: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name.strip("`"), _TYPES[kind]))
    return T.StructType(fields)


CHAT_DOCS = flat_schema(
    "_id string, timestamp timestamp, id string, authorChannelId string, authorName string, "
    "message string, membership string, isModerator boolean, isVerified boolean, isOwner boolean, "
    "originVideoId string, originChannelId string"
)

SUPERCHAT_DOCS = flat_schema(
    "_id string, timestamp timestamp, id string, authorChannelId string, authorName string, "
    "message string, purchaseAmount double, currency string, color string, significance int, "
    "headerBackgroundColor string, originVideoId string, originChannelId string"
)

BAN_DOCS = flat_schema(
    "_id string, timestamp timestamp, channelId string, originVideoId string, originChannelId string"
)

DELETION_DOCS = flat_schema(
    "_id string, timestamp timestamp, targetId string, retracted boolean, "
    "originVideoId string, originChannelId string"
)

MESSAGE_RUNS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "runs",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("text", T.StringType()),
                        T.StructField(
                            "emoji",
                            T.StructType(
                                [
                                    T.StructField("emojiId", T.StringType()),
                                    T.StructField("isCustomEmoji", T.BooleanType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

CHANNEL_RECORDS = flat_schema(
    "id string, name string, english_name string, org string, `group` string, "
    "subscriber_count int, video_count int, photo string"
)

RATES = flat_schema("currency string, rate double")

ROSTER_EXCLUSIONS = flat_schema("channelId string, reason string")

# Raw and Complete edition tables.
CHATS = flat_schema(
    "timestamp timestamp, id string, authorName string, authorChannelId string, body string, "
    "membership string, isModerator boolean, isVerified boolean, isOwner boolean, "
    "videoId string, channelId string"
)

SUPERCHATS = flat_schema(
    "timestamp timestamp, id string, authorName string, authorChannelId string, body string, "
    "amount float, currency string, color string, significance tinyint, videoId string, channelId string"
)

BANS = flat_schema("timestamp timestamp, authorChannelId string, videoId string, channelId string")

DELETIONS = flat_schema(
    "timestamp timestamp, id string, retracted boolean, videoId string, channelId string"
)

# Viewers who asked to be erased, kept with the Raw edition.
ERASED_VIEWERS = flat_schema("authorChannelId string")

# Standard edition tables.
STANDARD_CHATS = flat_schema(
    "timestamp timestamp, authorChannelId string, videoId string, channelId string, "
    "isMember boolean, bodyLength int"
)

STANDARD_SUPERCHATS = flat_schema(
    "timestamp timestamp, amount float, currency string, significance tinyint, "
    "authorChannelId string, videoId string, channelId string, bodylength bigint"
)

# Elements edition tables.
CHANNELS = flat_schema(
    "channelId string, name string, englishName string, affiliation string, `group` string, "
    "subscriptionCount int, videoCount int, photo string"
)

CHAT_STATS = flat_schema(
    "channelId string, period string, chats bigint, memberChats bigint, uniqueChatters bigint, "
    "uniqueMembers bigint, bannedChatters bigint, deletedChats bigint"
)

SUPERCHAT_STATS = flat_schema(
    "channelId string, period string, superChats bigint, uniqueSuperChatters bigint, totalSC bigint, "
    "averageSC bigint, totalMessageLength bigint, averageMessageLength bigint, "
    "mostFrequentCurrency string, mostFrequentColor string"
)


def with_period(schema: T.StructType) -> T.StructType:
    """The schema of a month-partitioned table: the columns plus ``period``."""
    return T.StructType(list(schema.fields) + [T.StructField("period", T.StringType())])
