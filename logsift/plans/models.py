"""Learned scores over firewall traffic.

``attack_scores`` learns from analyst verdicts per (source address, hour);
``anomaly_hours`` needs no labels and compares each sender hour with that
sender's own usual volume for the hour of day.  Features are aggregations
over all entries, computed in Spark; model fitting uses Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.props import is_denied, prop_num, prop_str
from logsift.schema import RECORD_ID

FEATURE_KEYS = ("action", "srcip", "dstIp", "dstPort")

FEATURES = [
    "log_requests",
    "denied_share",
    "log_targets",
    "log_ports",
    "log_senders",
    "port_spread",
    "log_source_hours",
]


def pair_features(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Features per (srcip text, UTC event hour) from every entry of the pair."""
    rows = entries.where(prop_str("srcip").isNotNull()).select(
        *RECORD_ID,
        prop_str("srcip").alias("srcip"),
        F.date_trunc("hour", "timestamp").alias("hour"),
        is_denied().alias("denied"),
        prop_str("dstIp").alias("dstIp"),
        prop_num("dstPort").alias("dstPort"),
        "sourceIp",
    )
    if distinct:
        rows = rows.distinct()
    per = rows.groupBy("srcip", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("denied").alias("denied"),
        F.count_distinct("dstIp").alias("targets"),
        F.count_distinct("dstPort").alias("ports"),
        F.count_distinct("sourceIp").alias("senders"),
    )
    hours = per.groupBy("srcip").agg(F.count(F.lit(1)).alias("source_hours"))
    f = per.join(hours, "srcip")
    return f.select(
        "srcip",
        "hour",
        F.log1p("requests").alias("log_requests"),
        (F.col("denied") / F.col("requests")).alias("denied_share"),
        F.log1p("targets").alias("log_targets"),
        F.log1p("ports").alias("log_ports"),
        F.log1p("senders").alias("log_senders"),
        (F.col("ports") / F.col("requests")).alias("port_spread"),
        F.log1p("source_hours").alias("log_source_hours"),
    )


def majority_labels(labels: DataFrame) -> DataFrame:
    """One verdict per (srcip, hour): the majority; ties are dropped."""
    votes = labels.groupBy("srcip", "hour").agg(
        F.sum("is_attack").alias("yes"), F.count(F.lit(1)).alias("all")
    )
    return votes.where(F.col("yes") * 2 != F.col("all")).select(
        "srcip", "hour", (F.col("yes") * 2 > F.col("all")).cast("double").alias("label")
    )


@dataclass
class AttackModel:
    """``aucs`` holds the area under the ROC curve of each fold whose held-out pairs have both verdicts."""

    model: PipelineModel
    aucs: list[float]


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )


def held_out_pairs(labelled: DataFrame, fold: int, share: float) -> DataFrame:
    """``labelled`` with ``held_out``: true for about ``share`` of each verdict's pairs.

    A hash of pair and fold decides, so every run and cluster holds out the same
    pairs.  The pair with a verdict's largest hash always stays in training.
    """
    place = F.pmod(F.xxhash64(F.lit(fold), "srcip", "hour"), F.lit(1 << 30)) / float(1 << 30)
    placed = labelled.withColumn("place", place)
    last = {row.label: row.last for row in placed.groupBy("label").agg(F.max("place").alias("last")).collect()}
    if len(last) < 2:
        raise ValueError("the labelled pairs hold one verdict only; a model needs both")
    limit = F.when(F.col("label") == 1, last[1.0]).otherwise(last[0.0])
    return placed.withColumn("held_out", (F.col("place") < share) & (F.col("place") < limit)).drop("place")


def fit_attack_model(features: DataFrame, labels: DataFrame, holdout: float = 0.3, folds: int = 3) -> AttackModel:
    """Fit on labelled pairs, keeping a ``holdout`` share of each verdict out.

    The model returned is that of the first fold; the other folds only measure
    how well held-out pairs are ranked.  Labels that hold one verdict only raise
    a ``ValueError``.
    """
    labelled = features.join(majority_labels(labels), ["srcip", "hour"]).persist()
    model, aucs = None, []
    for fold in range(folds):
        split = held_out_pairs(labelled, fold, holdout)
        test = split.where("held_out")
        measured = test.select("label").distinct().count() == 2
        if model and not measured:
            continue
        fitted = _pipeline().fit(split.where("not held_out"))
        model = model or fitted
        if measured:
            aucs.append(BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(fitted.transform(test)))
    labelled.unpersist()
    return AttackModel(model, aucs)


def score_pairs(features: DataFrame, fitted: AttackModel) -> DataFrame:
    """(srcip, hour, score) with score the attack probability."""
    scored = fitted.model.transform(features)
    return scored.select("srcip", "hour", vector_to_array("probability")[1].alias("score"))


def anomaly_hours(entries: DataFrame, threshold: float = 3.5, distinct: bool = True) -> DataFrame:
    """Sender hours whose entry count departs from the sender's usual count for that hour of day.

    Hours are arrival hours: a device clock set to 1970 must not stretch
    the sender's hour grid.  Every hour between a sender's first and last
    arrival is counted (quiet hours count 0).  The usual count is the median over the same hour of
    day; the spread is the median absolute deviation.  ``score`` is the
    robust z-score; rows with |score| >= threshold are flagged.
    """
    rows = entries.select(*RECORD_ID, "sourceIp", F.date_trunc("hour", "record_ts").alias("hour"))
    if distinct:
        rows = rows.distinct()
    counts = rows.groupBy("sourceIp", "hour").agg(F.count(F.lit(1)).alias("entries"))
    span = counts.groupBy("sourceIp").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select(
        "sourceIp", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    dense = grid.join(counts, ["sourceIp", "hour"], "left").select(
        "sourceIp", "hour", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.hour("hour").alias("hod"),
    )
    med = dense.groupBy("sourceIp", "hod").agg(F.percentile("entries", 0.5).alias("expected"))
    dev = dense.join(med, ["sourceIp", "hod"]).withColumn("absdev", F.abs(F.col("entries") - F.col("expected")))
    mad = dev.groupBy("sourceIp", "hod").agg(F.percentile("absdev", 0.5).alias("mad"))
    scored = dev.join(mad, ["sourceIp", "hod"]).withColumn(
        "score", (F.col("entries") - F.col("expected")) / (F.lit(1.4826) * F.col("mad") + F.lit(1.0))
    )
    return scored.select(
        "sourceIp", "hour", "entries", "expected", "score",
        (F.abs(F.col("score")) >= threshold).alias("anomalous"),
    ).where(F.col("anomalous"))

