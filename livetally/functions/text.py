"""Message text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMOJI_OPEN = "\ufff9"
EMOJI_CLOSE = "\ufffb"
REPLACEMENT = "\ufffd"

# A custom-emoji span: the opening mark, then one or more characters other than
# a line feed, as few as possible, then the closing mark. Only a line feed ends
# a span early, so the class is [^\n] rather than the dot.
CUSTOM_EMOJI_SPAN = EMOJI_OPEN + "[^\\n]+?" + EMOJI_CLOSE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_custom_emoji(message: str | Column) -> Column:
    """Each custom-emoji span becomes one U+FFFD; null stays null."""
    return F.regexp_replace(_col(message), F.lit(CUSTOM_EMOJI_SPAN), F.lit(REPLACEMENT))


def code_points(text: str | Column) -> Column:
    """Length of a text in Unicode code points, null for null."""
    return F.length(_col(text))


def flatten_runs(runs: str | Column) -> Column:
    """Concatenate message runs: text as is, a standard emoji as its id and a
    custom emoji (the flag present, true or false) as U+FFFD. A run with
    neither text nor emoji fails the job."""

    def piece(run: Column) -> Column:
        emoji = run.getField("emoji")
        return (
            F.when(run.getField("text").isNotNull(), run.getField("text"))
            .when(emoji.isNotNull() & emoji.getField("isCustomEmoji").isNotNull(), F.lit(REPLACEMENT))
            .when(emoji.isNotNull(), emoji.getField("emojiId"))
            .otherwise(F.raise_error(F.lit("message run has neither text nor emoji")).cast("string"))
        )

    return F.array_join(F.transform(_col(runs), piece), "")
