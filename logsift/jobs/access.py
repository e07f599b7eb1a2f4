"""Jobs about the people and devices behind addresses."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from logsift.jobs.common import distinct_entries, raw_entries
from logsift.plans import access as A
from logsift.plans.pseudonyms import pseudonymized

SECRET_VARIABLE = "LOGSIFT_PSEUDONYM_SECRET"


def device_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The device behind each firewall request, from address leases."""
    return A.device_attribution(raw_entries(spark, folder, keys=A.LEASE_KEYS))


def guessed_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Successful logins right after a run of failed ones from the same address."""
    return A.guessed_logins(raw_entries(spark, folder, keys=A.LOGIN_KEYS))


def pseudonymized_entries(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """All entries with pseudonyms for personal values.

    The secret comes from the argument or the environment variable
    ``LOGSIFT_PSEUDONYM_SECRET``; without either it is random, so the result can't
    be linked to that of another run.
    """
    return pseudonymized(distinct_entries(spark, folder), secret or os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32))
