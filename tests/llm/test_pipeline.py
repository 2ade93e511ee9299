"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from livetally.llm import tokens
from livetally.llm.queries import ranks_file
from livetally.session import checkpoint_root

# Made up for the test.
GOOD = "The committee met in the old hall and agreed that the new bridge over the river should be built before the winter."


@pytest.fixture
def folder(spark, tmp_path):
    draw = random.Random(1)
    words = GOOD.lower().strip(".").split()
    made = [" ".join(draw.choices(words, k=60)).capitalize() + ". " + GOOD.replace("winter", f"winter of {n}") for n in range(60)]
    rows = [*made, made[0], made[0], None, "", " \n ", "#### $$$$ 0000 " * 30, made[1] + " More."]
    docs = spark.createDataFrame([(k, text, len(text or "")) for k, text in enumerate(rows)], "doc_id long, text string, n_chars int")
    docs = docs.unionByName(docs.filter("doc_id = 5")).withColumn("row", F.lit("a further column"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = [(1, " ".join(made[7].split()[10:30])), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), rows


def test_pipeline_packs_what_passes_every_stage(spark, folder):
    source_dir, rows = folder
    found = corpus_pipeline.run(spark, source_dir).toPandas()
    kept = set(found["doc_id"])
    assert 7 not in kept  # holds a benchmark passage
    assert len(kept & {0, 60, 61}) == 1 and len(kept) >= 50
    encode = tokens.encoder(ranks_file()).ids
    for doc_id in (10, 20, 30):
        pieces = found[found["doc_id"] == doc_id].sort_values("piece")
        assert b"".join(pieces["ids"]) == encode(rows[doc_id], 0).tobytes()
    assert found.groupby("sequence_id")["length"].sum().max() <= 2048


def test_stages_keep_columns_and_leave_one_folder(spark, folder, tmp_path):
    import os

    source_dir, _ = folder
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, source_dir).columns == docs.columns
        assert stage(spark, docs.limit(0), source_dir).count() == 0
    root = checkpoint_root(spark).removeprefix("file://")
    before = set(os.listdir(root))
    corpus_pipeline.run(spark, source_dir)
    assert [name.split("-")[0] for name in set(os.listdir(root)) - before] == ["packing"]
