"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logsift.session import new_work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written once as Parquet and read back, so that later steps don't depend on its making."""
    folder = new_work_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
