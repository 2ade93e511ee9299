"""Document export files as the collector's database dumps them: JSON lines,
one document per line, instants written as ``{"$date": "<ISO-8601 UTC>"}``
and absent fields left out of their document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livetally import schemas
from livetally.constants import NON_MEMBER

DATE_KEY = "$date"
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def export_schema(schema: T.StructType) -> T.StructType:
    """The declared schema of an export: every timestamp field as its
    ``{"$date": text}`` wrapper."""
    wrapped = T.StructType([T.StructField(DATE_KEY, T.StringType())])
    return T.StructType(
        [T.StructField(f.name, wrapped if isinstance(f.dataType, T.TimestampType) else f.dataType)
         for f in schema.fields]
    )


def read_exports(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read export files with a declared schema; the instants become UTC
    timestamps with their milliseconds, an absent key reads as null. Lines
    that do not parse fail the job rather than turning into nulls."""
    docs = spark.read.schema(export_schema(schema)).option("mode", "FAILFAST").json(path)
    return docs.select(
        *[
            F.to_timestamp(F.col(f.name).getField(DATE_KEY), ISO_INSTANT).alias(f.name)
            if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_chat_exports(spark: SparkSession, path: str) -> DataFrame:
    """Chat documents from JSON-lines export files."""
    return read_exports(spark, path, schemas.CHAT_DOCS)


def read_keyed_chat_exports(spark: SparkSession, path: str) -> DataFrame:
    """Chat documents from JSON-lines export files in which the kind of a value matters.

    Each line is read as a variant, which keeps apart what a declared schema would merge: a
    message that isn't text (a number, say) is null, an absent membership is 'non-member', and
    only an explicit null membership is null.
    """
    lines = spark.read.option("singleVariantColumn", "doc").option("mode", "FAILFAST").json(path)
    value = lambda key, kind: F.variant_get("doc", f"$.{key}", kind)

    def column(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.TimestampType):
            return F.to_timestamp(value(f"{field.name}['{DATE_KEY}']", "string"), ISO_INSTANT)
        if field.name == "message":
            return F.when(F.schema_of_variant(value("message", "variant")) == F.lit("STRING"), value("message", "string"))
        if field.name == "membership":
            return F.when(value("membership", "variant").isNull(), F.lit(NON_MEMBER)).otherwise(value("membership", "string"))
        return value(field.name, field.dataType.simpleString())

    return lines.select(*[column(field).alias(field.name) for field in schemas.CHAT_DOCS.fields])
