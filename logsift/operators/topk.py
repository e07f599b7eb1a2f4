"""Exact top-k per group without sending a whole group to one task.

Ranking with a window over ``partitionBy(group)`` sorts each group in a
single task, which fails when one group holds a large share of the rows.
Here each group is first split into salt buckets by a hash of the row's own
identity; the top k of every bucket is kept, and the final ranking sorts at
most ``buckets * k`` candidates per group.  The global top k of a group is
always among its buckets' top k, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    identity: list[str],
    rank: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """Keep ranks 1..k of each group under a total order, adding ``rank``.

    ``order`` must be a total order within a group (break ties on the
    identity columns) so that ranks are deterministic.
    """
    salt = "_topk_salt"
    salted = df.withColumn(salt, F.pmod(F.xxhash64(*identity), F.lit(buckets)))
    local = Window.partitionBy(*group, salt).orderBy(*order)
    kept = (
        salted.withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank", salt)
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return kept.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)
