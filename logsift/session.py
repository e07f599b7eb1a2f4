"""Session settings and shared working folders.

Jobs that write a store or cut lineage need a folder every executor can
reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``;
only a local-mode session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: days, hours and index names are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def few_state_parts(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in at most two parts per core.

    Every batch saves every part, so with bounded batches more parts only cost time.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    A local-mode session that has neither gets a new temporary folder, which
    is then also set as its checkpoint directory.  On a cluster without the
    setting this fails rather than write to one machine's local disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="logsift-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/logsift/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_work_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder like that of :func:`new_work_dir`, removed again at the end."""
    made = new_work_dir(spark, name)
    try:
        yield made
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
