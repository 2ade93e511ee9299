"""How likely a chat message is to be moderated, learned from its text.

A logistic regression over hashed words and character triples is trained on
the earlier chats. Its scores are then calibrated on the latest of them, which
it hasn't seen: where text tells nothing about moderation, the calibration
levels all scores out to the share of moderated chats.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
REGULARIZATION = 1e-3
CALIBRATION_SHARE = 0.2  # of the latest training chats
LEAST_RISK = 1e-6


def moderated_chats(chats: DataFrame, deletions: DataFrame, bans: DataFrame) -> DataFrame:
    """The chats with ``moderated``: whether a moderator deleted the chat, without retracting,
    or banned its author in the same video."""
    deleted = deletions.where(F.col("retracted") == F.lit(False)).select(F.col("id"), F.lit(True).alias("_deleted")).distinct()
    banned = bans.select("authorChannelId", "videoId", F.lit(True).alias("_banned")).distinct()
    marked = chats.join(deleted, "id", "left").join(banned, ["authorChannelId", "videoId"], "left")
    return marked.withColumn("moderated", F.coalesce("_deleted", "_banned", F.lit(False))).drop("_deleted", "_banned")


def _hashed(texts: DataFrame) -> DataFrame:
    """Adds the words and character triples of ``body`` as a sparse vector."""
    text = F.lower("body")
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    triples = F.transform(places, lambda k: F.concat(F.lit("3:"), F.substring(text, k, F.lit(3))))
    terms = F.concat(F.filter(F.split(text, r"\s+"), lambda word: word != ""), triples)
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(texts.withColumn("terms", terms)).drop("terms")


def _weighted(chats: DataFrame) -> DataFrame:
    """Each text once per outcome, weighted by its chats, so that a text repeated very often costs two rows."""
    counted = chats.groupBy("body").agg(F.count_if("moderated").alias("yes"), F.count_if(~F.col("moderated")).alias("no"))
    outcome = lambda label, count: F.struct(F.lit(label).alias("label"), F.col(count).cast("double").alias("weight"))
    return counted.select("body", F.inline(F.array(outcome(1.0, "yes"), outcome(0.0, "no")))).where(F.col("weight") > 0)


def _fit(rows: DataFrame, regularization: float) -> LogisticRegressionModel | None:
    """None where all rows have the same outcome, of which nothing can be learned."""
    if rows.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=regularization, standardization=False, maxIter=50).fit(rows)


def _margin(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def fit_risk(chats: DataFrame):
    """Learn from chats with ``body``, ``timestamp`` and ``moderated``; returns a function that adds ``risk`` to others.

    The risk depends on the body alone, and lies strictly between 0 and 1. Where
    nothing can be learned it is the share of moderated chats.
    """
    total = chats.agg(
        F.count(F.lit(1)).alias("chats"),
        F.count_if("moderated").alias("moderated"),
        F.percentile_approx(F.unix_micros("timestamp"), 1 - CALIBRATION_SHARE).alias("split"),
    ).first()
    share = (total.moderated + 0.5) / (total.chats + 1)
    model = scale = None
    if total.chats:
        early = F.unix_micros("timestamp") < total.split
        model = _fit(_hashed(_weighted(chats.where(early))), REGULARIZATION)
        if model is not None:
            margins = _margin(model, _hashed(_weighted(chats.where(~early))))
            scale = _fit(VectorAssembler(inputCols=["margin"], outputCol="features").transform(margins), 0.0)

    def add_risk(others: DataFrame) -> DataFrame:
        bounded = lambda risk: F.greatest(F.least(risk, F.lit(1 - LEAST_RISK)), F.lit(LEAST_RISK))
        if scale is None or scale.coefficients[0] <= 0:
            return others.withColumn("risk", bounded(F.lit(share)))
        logit: Column = F.col("margin") * float(scale.coefficients[0]) + float(scale.intercept)
        return _margin(model, _hashed(others)).withColumn("risk", bounded(1 / (1 + F.exp(-logit)))).drop("margin")

    return add_risk
