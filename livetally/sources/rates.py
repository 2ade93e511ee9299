"""The currency rate snapshot as the rate fetcher leaves it: a folder with one
text file per currency, named by the currency code and holding the rate in
yen as a decimal number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_rate_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``currency`` is the file name and ``rate`` its whole
    content as a double. A value that is not a number fails the job."""
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(
        F.col("_metadata.file_name").alias("currency"),
        F.trim(F.col("value")).cast("double").alias("rate"),
    )
