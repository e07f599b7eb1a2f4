"""Graph and learned-score jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.jobs.common import raw_entries
from logsift.plans import graph as G
from logsift.plans import models as M
from logsift.session import new_work_dir
from logsift.sources.tables import read_table


def host_contact_components(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses linked by denied traffic, in connected components."""
    return G.host_contact_components(raw_entries(spark, folder, keys=G.GRAPH_KEYS))


def attack_source_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Attack scores per (source address, hour), learned from analyst verdicts.

    About 30% of each verdict's pairs are held out; the fitted pipeline is saved
    beside the run's other outputs.
    """
    features = M.pair_features(raw_entries(spark, folder, keys=M.FEATURE_KEYS)).persist()
    fitted = M.fit_attack_model(features, read_table(spark, folder, "source_labels"))
    fitted.model.write().save(new_work_dir(spark, "attack-model"))
    return M.score_pairs(features, fitted)


def traffic_anomaly_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Sender hours far from the sender's usual volume for that hour of day."""
    return M.anomaly_hours(raw_entries(spark, folder, properties=False))
