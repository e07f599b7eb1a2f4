"""Archived relay files read as (file_path, line_no, value) lines.

Relay archives hold one text file per relay and day, of any size.  Spark
splits large files, so lines are counted per split first; a line's number is
its place in its split plus the lines of the file's earlier splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
COMPRESSED = r"(?i)\.(gz|bz2|zst|lz4|snappy|deflate)$"


def read_archive_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files with their file path and 1-based line number.

    Only a line feed ends a line, so a CR before it is kept; a final line feed
    starts no further line.  The reader drops a byte-order mark at the start
    of a file, and it is put back where the lines are shorter than the file.  In
    compressed files, whose text length isn't known beforehand, it stays dropped.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("at"),
        "value",
    )
    whole = Window.partitionBy("file_path")
    earlier = whole.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("file_path", "split", "size")
        .agg(F.min("at").alias("first"), F.count("at").alias("n"), F.sum(F.octet_length("value") + 1).alias("bytes"))
        .select(
            "file_path", "split", "first",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
            ((F.sum("bytes").over(whole) < F.col("size")) & ~F.col("file_path").rlike(COMPRESSED)).alias("marked"),
        )
    )
    number = F.col("at") - F.col("first") + F.col("before") + 1
    value = F.when(F.col("marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    return lines.join(splits, ["file_path", "split"]).select("file_path", number.alias("line_no"), value.alias("value"))
