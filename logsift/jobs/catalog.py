"""Index-catalogue jobs: lifecycle decisions and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logsift.plans import retention as R
from logsift.sources.tables import read_table

POLICY_AS_OF = dt.date(2026, 3, 14)


def _decided(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return R.apply_retention_policies(
        read_table(spark, folder, "index_inventory"),
        read_table(spark, folder, "retention_policies"),
        as_of,
    )


def apply_retention_policies(spark: SparkSession, folder: str, as_of: dt.date = POLICY_AS_OF) -> DataFrame:
    """Which daily indices the lifecycle policies delete as of a date."""
    return _decided(spark, folder, as_of).select("index_name", "policy_name", "index_date", "delete")


def unmanaged_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Indices that no enabled policy will ever delete, or without a valid date."""
    return R.unmanaged_indices(_decided(spark, folder, POLICY_AS_OF))
