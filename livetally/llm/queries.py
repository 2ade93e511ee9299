"""The corpus operators applied to the tables of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.llm import (
    balanced_windows,
    decontamination,
    licenses,
    line_dedup,
    neighbours,
    packing,
    page_text,
    personal_data,
    quality,
    simhash,
    spelling,
    toxicity,
    whitening,
)
from livetally.llm.tables import read_table

QUERIES = 20  # one in so many vectors is a query
HELD_OUT = 5  # one in so many documents is never learned from
TRAINING_LABELS = 50_000  # labelled documents that the toxicity lexicon is learned from, at most


def ranks_file() -> str:
    """Rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest neighbours of every vector whose vec_id is divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERIES == 0))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each token piece of every document lies in the packed training sequences."""
    pieces = packing.token_pieces(read_table(spark, source_dir, "documents"), ranks_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(digests)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract_text(read_table(spark, source_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.benchmark_overlap(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )
    hits = decontamination.hit_words(F.col("spans"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines and passages that stand in an earlier one."""
    return line_dedup.drop_repeated_lines(read_table(spark, source_dir, "documents"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents, with the words where it stands."""
    found = licenses.find_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("notices").alias("notice")).select("doc_id", "notice.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is good text, and whether it is kept."""
    docs = read_table(spark, source_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_scorer(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= quality.KEPT).alias("kept"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labels outside the held-out fifth."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    labels = read_table(spark, source_dir, "labels").filter(~held_out)
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_LABELS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "toxic")), "doc_id")
    lexicon = toxicity.learn_lexicon(labelled)
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def personal_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many identifiers of each kind every document holds, and where all personal data stands."""
    found = personal_data.personal_data(read_table(spark, source_dir, "documents"))
    base = F.filter("spans", lambda span: span.kind != personal_data.LEARNED)
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")
    counts = [F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.FORMATS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def pack_even_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each token piece of every document lies in training windows without padding."""
    placed = balanced_windows.pack_evenly(read_table(spark, source_dir, "documents"), ranks_file())
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The more frequent form that each word of the documents is probably a variant of."""
    return spelling.spelling_forms(spelling.count_words(read_table(spark, source_dir, "documents")))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector along the 16 directions of largest variance, scaled to variance one."""
    found = whitening.whiten(read_table(spark, source_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
