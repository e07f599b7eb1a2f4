"""Small samples of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def small_sample(rows: DataFrame, most: int, seed: int = 1) -> DataFrame:
    """At most ``most`` rows from all over the table.

    The share to draw follows from the number of rows, so the tasks together hand on
    about twice as many rows as are kept, however large the table is.
    """
    share = 2 * most / max(rows.count(), 1)
    return (rows.sample(share, seed=seed) if share < 1 else rows).limit(most)
