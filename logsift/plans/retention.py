"""Lifecycle policies over the daily index catalogue.

A policy names indices by a pattern in which ``*`` stands for any text.  What
stands before the first ``*`` must begin the index's name, so names are joined
with the policies on their beginnings, and only those that share one are held
against the whole pattern.  Neither side has to be small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INDEX_DATE_FORMAT = "yyyy-MM-dd"


def index_date_of(name: Column) -> Column:
    """The date named by the last ten characters, when they are a real
    yyyy-MM-dd date preceded by '-'; else null."""
    tail = F.substring(name, -10, 10)
    shaped = (F.length(name) >= 11) & (F.substring(name, -11, 1) == "-") & tail.rlike(
        r"^\d{4}-\d{2}-\d{2}$"
    )
    return F.when(shaped, F.try_to_date(tail, INDEX_DATE_FORMAT))


def applying_policies(names: DataFrame, policies: DataFrame) -> DataFrame:
    """``index_name``, ``policy_name``, ``delete_after_days`` for every name that an enabled policy matches.

    The highest priority wins, then the smaller policy name.
    """
    literal = F.regexp_replace("index_pattern", r"([\\%_])", r"\\$1")
    rules = policies.where("enabled").select(
        F.substring_index("index_pattern", "*", 1).alias("start"),
        F.replace(literal, F.lit("*"), F.lit("%")).alias("like"),
        F.struct(F.col("priority").isNull(), -F.col("priority"), "policy_name", "delete_after_days").alias("policy"),
    )
    name = F.col("index_name")
    starts = F.transform(F.sequence(F.lit(0), F.length(name)), lambda n: F.substring(name, F.lit(1), n))
    begun = names.select("index_name").distinct().select("index_name", F.explode(starts).alias("start"))
    hits = begun.join(rules, "start").where(F.like(name, F.col("like")))
    best = hits.groupBy("index_name").agg(F.min("policy").alias("policy"))
    return best.select("index_name", "policy.policy_name", "policy.delete_after_days")


def apply_retention_policies(
    inventory: DataFrame, policies: DataFrame, as_of: dt.date
) -> DataFrame:
    """Which indices the policies delete as of a date.

    Per index: the applying policy (enabled, highest priority, whole-name
    match), the date in its name, and ``delete`` when that date is at least
    the policy's days before ``as_of``.  Names starting with '.' are never
    deleted.
    """
    decided = inventory.select("index_name", "docs_count", "store_bytes").join(
        applying_policies(inventory, policies), "index_name", "left"
    )
    name, policy, days = F.col("index_name"), F.col("policy_name"), F.col("delete_after_days")
    day = index_date_of(name)
    delete = (
        policy.isNotNull()
        & days.isNotNull()
        & day.isNotNull()
        & ~name.startswith(".")
        & (day <= F.date_sub(F.lit(as_of), days.cast("int")))
    )
    return decided.select(
        "index_name",
        "policy_name",
        day.alias("index_date"),
        F.coalesce(delete, F.lit(False)).alias("delete"),
        days.cast("int").alias("delete_after_days"),
        "docs_count",
        "store_bytes",
    )


def unmanaged_indices(decided: DataFrame) -> DataFrame:
    """Indices no policy will ever delete, or whose names carry no valid date.

    ``decided`` is the output of :func:`apply_retention_policies`.
    """
    issue = (
        F.when(F.col("policy_name").isNull(), F.lit("no_policy"))
        .when(F.col("delete_after_days").isNull(), F.lit("kept_forever"))
        .when(F.col("index_date").isNull(), F.lit("no_date"))
    )
    return (
        decided.where(~F.col("index_name").startswith("."))
        .select("index_name", issue.alias("issue"), "docs_count", "store_bytes")
        .where(F.col("issue").isNotNull())
    )
