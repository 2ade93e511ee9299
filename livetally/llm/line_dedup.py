"""Removal of repeated lines and passages by winnowing over line hashes.

A window is the shortest stretch of lines, from any line on or back, that holds
``min_words`` words. Its smallest line hash is a fingerprint, so every repeated
passage of that many words has one wherever it stands. Spark joins each fingerprint
with its first place; the match is extended both ways over equal lines, and the later
copy is deleted. Everything is made of built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.tables import join_group, store

MIN_WORDS = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it anywhere in ``body``."""
    return F.transform(F.array(value), body)[0]


def _lines(text: Column) -> Column:
    """Hash, a second hash and words of each line that isn't blank."""

    def line(value: Column) -> Column:
        value = F.trim(value)
        blanks = F.length(value) - F.length(F.replace(value, F.lit(" "), F.lit("")))
        words = F.when(value == "", 0).when(F.contains(value, F.lit("  ")), F.size(F.split(value, " +"))).otherwise(blanks + 1)
        return F.struct(F.xxhash64(value).alias("hash"), F.hash(value).alias("check"), words.alias("words"))

    return F.filter(F.transform(F.split(text, "\n"), line), lambda x: x.words > 0)


def _fingerprints(lines: Column, min_words: int) -> Column:
    """The smallest line of each window, with the hash by which it is joined.

    A line that has ``min_words`` words is joined by its own hash. Shorter ones are
    too common to tell passages apart: from each a window reaches ahead and another one
    back, and its smallest short line is joined by the hash of the whole window.
    """

    def of_window(at: Column, near: Column, step: int) -> Column:
        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("size"))
        longer = lambda sum_, line: F.struct((sum_.words + line.words).alias("words"), (sum_.size + 1).alias("size"))
        reach = F.aggregate(near, nothing, lambda sum_, line: F.when(sum_.words >= min_words, sum_).otherwise(longer(sum_, line)))

        def smallest(window: Column) -> Column:
            short = F.transform(window, lambda x, k: F.when(x.words < min_words, F.struct(x.hash, (at + k * step).alias("at"))))
            key = F.xxhash64(F.lit(step), F.transform(window, lambda x: x.hash))
            return F.struct(F.array_min(short).at.alias("at"), key.alias("key"))

        return _let(reach, lambda x: F.when(x.words >= min_words, _let(F.slice(near, 1, x.size), smallest)))

    def ahead(at: Column) -> Column:
        alone = F.struct(at.alias("at"), lines[at].hash.alias("key"))
        return F.when(lines[at].words >= min_words, alone).otherwise(of_window(at, F.slice(lines, at + 1, min_words), 1))

    def back(at: Column) -> Column:
        behind = F.reverse(F.slice(lines, F.greatest(at + 2 - min_words, F.lit(1)), F.least(at + 1, F.lit(min_words))))
        return F.when(lines[at].words < min_words, of_window(at, behind, -1))

    places = F.sequence(F.lit(0), F.size(lines) - 1)
    every = F.when(F.size(lines) > 0, F.concat(F.transform(places, ahead), F.transform(places, back)))
    return F.filter(every, lambda x: x.isNotNull())


def _short_lines(lines: Column, min_words: int) -> Column:
    """Hashes of the lines up to the first one that has a fingerprint of its own."""
    longer = F.array_position(F.transform(lines, lambda x: x.words >= min_words), True)
    kept = F.when(longer > 0, F.slice(lines, 1, longer.cast("int") - 1)).otherwise(lines)
    return F.transform(kept, lambda x: x.hash)


def _alike(left: Column, right: Column, most: int) -> Column:
    """How many hashes two lists have in common from their start."""
    total = F.lit(0)
    for count in range(1, most + 1):
        equal = (F.size(left) >= count) & (F.size(right) >= count) & (F.slice(left, 1, count) == F.slice(right, 1, count))
        total = total + equal.cast("int")
    return total


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every passage of ``min_words`` words or more that stands earlier too.

    Documents are read in order of doc_id, lines in order within each; the first copy of
    a passage stays. Passages are whole lines, compared without outer blanks; short lines
    go only as part of one. Words are parted by blanks, one or several.

    ``docs`` has doc_id and text. Returns all its rows and columns, with the remaining lines as
    text and one more column, deleted_lines. A document may end up empty but is never
    dropped. Null texts stay null, texts without repeated lines stay as they are. Rows
    without a doc_id come first; repeated rows count as later copies.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    stored = store(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"), _lines(F.col("text")).alias("lines")), "lines"
    )
    lines = F.col("lines")
    back = lambda at: F.reverse(F.slice(lines, F.greatest(at + 1 - min_words, F.lit(1)), F.least(at, F.lit(min_words))))

    def place(found: Column) -> Column:
        return F.struct(
            found.key.alias("key"),
            F.struct(
                F.col("doc.doc_id").alias("doc_id"),
                F.col("row").alias("row"),
                found.at.alias("at"),
                lines[found.at].check.alias("check"),
                _short_lines(back(found.at), min_words).alias("before"),
                _short_lines(F.slice(lines, found.at + 2, min_words), min_words).alias("after"),
            ).alias("place"),
        )

    places = stored.select(F.inline(F.transform(_fingerprints(lines, min_words), place)))
    runs = (
        join_group(places, "key", "place.row", F.min("place").alias("first"), F.count("*").alias("places"))
        .filter("places > 1 and (place.row <> first.row or place.at <> first.at) and place.check = first.check")
        .select(
            "place.row",
            (F.col("place.at") - _alike(F.col("place.before"), F.col("first.before"), min_words)).alias("from"),
            (F.col("place.at") + _alike(F.col("place.after"), F.col("first.after"), min_words)).alias("to"),
        )
    )
    repeated = runs.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("from", "to")))).alias("repeated"))
    text = F.col("doc.text")

    def remaining(parts: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(parts) - 1)
        filled = F.filter(every, lambda k: F.trim(parts[k]) != "")
        kept = _let(filled, lambda places: F.array_except(every, F.transform("repeated", lambda k: places[k])))
        return F.trim(F.array_join(F.transform(kept, lambda k: parts[k]), "\n"))

    shortened = F.when(F.col("repeated").isNull(), text).otherwise(_let(F.split(text, "\n"), remaining))
    columns = [shortened.alias("text") if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns if name != "deleted_lines"]
    # Broadcasting the deletions would only ever suit small inputs.
    joined = stored.select("row", "doc").join(repeated.hint("merge"), "row", "left")
    return joined.select(*columns, F.coalesce(F.size("repeated"), F.lit(0)).alias("deleted_lines"))
