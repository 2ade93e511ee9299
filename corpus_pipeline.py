"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its result is written before the next
one starts, so a lost executor repeats at most one stage. Its work tables are deleted then.

Null and empty texts pass every stage that doesn't reject them; repeated rows are near
duplicates, of which one stays. Further columns are kept up to the packing, which returns
token pieces. An empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.llm import decontamination, line_dedup, packing, quality, simhash
from livetally.llm.queries import ranks_file
from livetally.llm.tables import delete_folders, folders_made, read_table, store


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete lines and passages that stand in an earlier document."""
    shortened = line_dedup.drop_repeated_lines(docs).drop("deleted_lines")
    return shortened.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal ones."""
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs, ranks_file())


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token pieces of all documents that pass every stage, with their places in sequences."""
    docs = read_table(spark, source_dir, "documents")
    finished: list[str] = []
    for name, stage in STAGES:
        with folders_made() as made:
            docs = store(stage(spark, docs, source_dir), name)
        *work, kept = made
        delete_folders(spark, finished + work)
        finished = [kept]
    return docs
