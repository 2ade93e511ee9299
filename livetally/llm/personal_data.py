"""Personal data in texts: fixed formats, and identifiers learned from their contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their format.
They are the seeds of a bootstrapping, as are strings that look like credentials: the words next
to them are patterns, and patterns and identifier-like tokens form a graph. A pattern is as
reliable as the share of its tokens that are seeds; a token is as reliable as the patterns
around it. Reliable tokens join the seeds, and after some rounds the tokens found this way are
reported too, credentials only where a reliable pattern confirms them. Everything is made
of built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livetally.llm.tables import store

# Formats, in the order in which equal starts are listed. The look-behinds and
# possessive quantifiers change no match; they keep long runs of letters or digits linear.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED = "other"

# A token with a digit, such as a customer number or a key.
TOKEN = r"(?<![A-Za-z0-9._/-])(?=[A-Za-z._/-]*+[0-9])[A-Za-z0-9]++(?:[._/-]++[A-Za-z0-9]++)*+"
TOKEN_LENGTH = 8
TOKEN_DIGITS = 4
# Long mixtures of letters and digits look like passwords and keys, whatever stands around them.
CREDENTIAL = r"^(?=.*[A-Za-z].*[A-Za-z].*[A-Za-z])(?=(?:[^0-9]*[0-9]){4})[A-Za-z0-9_-]{20,}$"

# The word next to a match, with all that stands between them.
WORD_BEFORE = r"(?<!\p{L})\p{L}++\P{L}*+$"
WORD_AFTER = r"^\P{L}*+\p{L}++"
NEAR = 48  # characters that hold the next word whole most of the time; all are searched where they don't

ROUNDS = 3
PATTERN_SUPPORT = 3  # known tokens that a pattern needs
RELIABLE = 0.8


def _matches(text: Column, pattern: str) -> Column:
    """Each match with what stands before it: that text's length, last word and first word.

    One more entry without a match has what stands after the last one.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def word(part: Column, near: Column, whole: str, pattern: str) -> Column:
        close = F.regexp_extract(near, whole, 0)
        return F.when(close != "", close).otherwise(F.regexp_extract(part, pattern, 0))

    between = F.transform(
        F.split(text, pattern, -1),
        lambda part: F.struct(
            F.length(part).alias("length"),
            word(part, F.right(part, F.lit(NEAR)), r"(?<=\P{L})" + WORD_BEFORE, WORD_BEFORE).alias("end"),
            word(part, F.left(part, F.lit(NEAR)), WORD_AFTER + r"(?=\P{L})", WORD_AFTER).alias("begin"),
        ),
    )
    return F.arrays_zip(values.alias("value"), between.alias("before"))


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a format can be real, or a token an identifier."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == LEARNED, (F.length(value) >= TOKEN_LENGTH) & (F.length(digits) >= TOKEN_DIGITS))
        .otherwise(value.isNotNull())
    )


def find_matches(docs: DataFrame) -> DataFrame:
    """Valid matches of all formats and identifier-like tokens, with their places.

    Returns row (a number for each row of ``docs``), doc_id, rank, kind, start, end, value,
    contexts (the words on both sides) and known (whether a fixed format covers a token).
    Every document has one more row without a kind.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    searches = [
        F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), _matches(text, pattern).alias("found"))
        for rank, (kind, pattern) in enumerate({**FORMATS, LEARNED: TOKEN}.items())
    ]
    document = F.struct(F.lit(-1).alias("rank"), F.lit(None).cast("string").alias("kind"), _matches(F.lit(""), "-").alias("found"))
    found = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .select("row", "doc_id", F.explode(F.array(document, *searches)).alias("search"))
        .select("row", "doc_id", "search.*")
        .select("row", "doc_id", "rank", "kind", F.posexplode("found").alias("nth", "match"))
        .select("row", "doc_id", "rank", "kind", "nth", "match.value", "match.before")
        .filter("kind is null or value is not null or nth > 0")
        .repartition("row")
    )
    in_order = Window.partitionBy("row", "rank").orderBy("nth")
    length = F.coalesce(F.length("value"), F.lit(0))
    one_blank = lambda context: F.regexp_replace(F.lower(context), r"\s+", " ")
    left, right = one_blank(F.col("before.end")), one_blank(F.lead("before.begin").over(in_order))
    sides = F.array(F.concat(F.lit("< "), F.trim(left)), F.concat(F.lit("> "), F.trim(right)))
    placed = (
        found.withColumn("end", F.sum(F.col("before.length") + length).over(in_order).cast("int"))
        .withColumn("start", F.col("end") - length)
        .withColumn("contexts", F.when(F.col("kind").isNotNull(), F.filter(sides, lambda side: F.length(side) > 2)))
        .filter(F.col("kind").isNull() | _valid(F.col("kind"), F.col("value")))
    )
    fixed = F.col("rank").between(0, len(FORMATS) - 1)
    so_far = lambda *order: Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.max(F.when(fixed, F.col("end"))).over(so_far("start", "rank"))
    following = F.min(F.when(fixed, F.col("start"))).over(so_far(F.desc("start"), F.desc("rank")))
    known = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return placed.select("row", "doc_id", "rank", "kind", "start", "end", "value", "contexts", known.alias("known"))


def reliable_tokens(places: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Tokens that reliable patterns surround, as (value, score).

    ``places`` has value, context, known (whether it is a seed) and fixed (whether a format has found
    it) for each place of a seed or token; what is fixed isn't returned. Patterns are scored over
    distinct values, so a copied text counts once.
    """
    edges = store(places.groupBy("value", "context").agg(F.max("known").alias("known"), F.max("fixed").alias("fixed")), "contexts")
    found = None
    for _ in range(rounds):
        scored = edges if found is None else edges.join(found, "value", "left")
        score = F.when(F.col("known"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)) if found is not None else 0.0)
        patterns = (
            scored.groupBy("context")
            .agg((F.sum(score) / (F.count("*") + 1)).alias("reliability"), F.sum(score).alias("support"))
            .filter(F.col("support") >= PATTERN_SUPPORT)
        )
        found = (
            edges.filter(~F.col("fixed"))
            .join(patterns, "context", "left")
            .groupBy("value")
            .agg(F.avg(F.coalesce("reliability", F.lit(0.0))).alias("mean"), F.max("reliability").alias("score"))
            .filter(F.col("score") >= RELIABLE)
            .select("value", "score")
        )
        found = store(found, "identifiers")
    return found


def personal_data(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Where personal data stands in each text.

    ``docs`` has doc_id and text; other columns are ignored. Returns for every row doc_id and
    spans: an array of structs with start, rank, end (code points, end exclusive) and kind, by
    start and then in the order of FORMATS, learned identifiers ("other") last. Learned spans
    never overlap those of fixed formats. Null and empty texts have none; repeated rows
    each have their own.
    """
    matches = store(find_matches(docs), "matches")
    tokens = matches.filter((F.col("kind") == LEARNED) & ~F.col("known"))
    fixed = F.col("kind") != LEARNED  # whole matches; the tokens within them have other words around them
    seed = fixed | F.col("value").rlike(CREDENTIAL)
    places = matches.filter(fixed | ~F.col("known")).select("value", F.explode("contexts").alias("context"), seed.alias("known"), fixed.alias("fixed"))
    unseen = tokens.join(reliable_tokens(places, rounds), "value", "left_semi")
    reported = matches.filter(F.col("kind").isNull() | (F.col("kind") != LEARNED)).unionByName(unseen.select(*matches.columns))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "rank", "end", "kind"))
    return reported.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("spans")).drop("row")
