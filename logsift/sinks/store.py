"""The entry store: Parquet partitioned by day, written replay-safe.

Layout::

    <store>/index_date=YYYY-MM-DD/batch=<run>-<n>/part-*.parquet

Each write names its own ``batch`` value and overwrites only the
(index_date, batch) partitions it produces (dynamic partition overwrite).
Writing the same batch again, as a replayed micro-batch or a rerun of a
backfill does, replaces its earlier files instead of adding rows.  A whole
day is one ``index_date`` folder, so retention removes days as folders and
readers never see half a day.

Before a write, rows of a day are brought together in parts of bounded size, so
a batch adds few files however many tasks made it.  :func:`compact_days` later folds small files together: it writes
a day's rows to a new folder and then publishes one small file that names the
new folder and those it replaces.  :func:`read_store` follows these files, so
read a store through it.
"""

from __future__ import annotations

import datetime as dt
import uuid
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_PATTERN = re.compile(r"[a-z0-9_-]+")
INDEX_NAME_FORMAT = "yyyy-MM-dd"
MARKER = "_logsift_store"
#: Folders that compaction writes, and the files that publish them.
COMPACTED, SWAP = "batch=compacted-", "_compaction-"


def check_prefix(prefix: str) -> str:
    if not PREFIX_PATTERN.fullmatch(prefix or ""):
        raise ValueError(f"index prefix {prefix!r} must match [a-z0-9_-]+")
    return prefix


def route(entries: DataFrame, prefix: str = "syslog", by: str = "ingest") -> DataFrame:
    """Add ``index_date`` and ``index_name`` (prefix-yyyy-MM-dd, UTC).

    ``by='ingest'`` routes on ``ingest_ts`` (the arrival time), so late
    records land in the day they arrived; ``by='event'`` routes on the
    entry's own ``timestamp``.
    """
    check_prefix(prefix)
    source = {"ingest": "ingest_ts", "event": "timestamp"}[by]
    day = F.to_date(F.col(source))
    return entries.withColumn("index_date", day).withColumn(
        "index_name", F.concat(F.lit(prefix + "-"), F.date_format(F.col(source), INDEX_NAME_FORMAT))
    )


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_batch(df: DataFrame, path: str, batch: str, partition_by=("index_date",), gather: bool = True) -> None:
    """Write one batch into a store, replacing only this batch's partitions.

    The session's advisory partition size decides how much goes into one file.
    Rows whose days are together already need no ``gather``, which shuffles them whole.
    """
    out = (df.hint("rebalance", *partition_by) if gather else df).withColumn("batch", F.lit(batch)).sortWithinPartitions(*partition_by)
    _dynamic(out.write).partitionBy(*partition_by, "batch").parquet(path)


def write_quarantine(rejects: DataFrame, path: str, batch: str) -> None:
    """Write rejected records beside the store, replacing only this batch."""
    out = rejects.withColumn("batch", F.lit(batch))
    _dynamic(out.write).partitionBy("batch").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected topic records with their reason; empty if none were written."""
    make_folder(spark, path)
    return spark.read.schema("topic string, partition int, offset bigint, value string, reason string").parquet(path).drop("batch")


def _live_folders(fs, day_path, jvm) -> tuple[list, int]:
    """A day's folders that hold its rows now, and how often the day was compacted."""
    folders, replaced, published, swaps = {}, set(), set(), 0
    for status in fs.listStatus(day_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            folders[name] = status.getPath()
        elif name.startswith(SWAP):
            stream = fs.open(status.getPath())
            new, *old = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
            stream.close()
            published.add(new)
            replaced.update(old)
            swaps += 1
    live = [
        path for name, path in sorted(folders.items())
        if name not in replaced and (name in published or not name.startswith(COMPACTED))
    ]
    return live, swaps


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The whole store as one table; the ``batch`` column is dropped.

    Of a compacted day, the compacted rows are read and not those they replace,
    even if a replayed batch has written them again.
    """
    fs, hpath, jvm = _fs(spark, path)
    live = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            if status.isDirectory() and status.getPath().getName().startswith("index_date="):
                live += [p.toString() for p in _live_folders(fs, status.getPath(), jvm)[0]]
    return spark.read.option("basePath", path).parquet(*(live or [path])).drop("batch")


def index_pattern_like(pattern: str) -> str:
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%")


def scan(
    store: DataFrame, pattern: str = "syslog*", start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Stored entries whose index name matches ``pattern`` and time is in [start, end).

    Days are routed by arrival, so a late entry, or one whose clock runs ahead,
    can sit in any day: every day is scanned, and the time bounds are pushed to
    its files.
    """
    df = store.where(F.col("index_name").like(index_pattern_like(pattern)))
    if start is not None:
        df = df.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("timestamp") < F.lit(end).cast("timestamp"))
    return df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder unless it exists."""
    fs, hpath, _ = _fs(spark, path)
    fs.mkdirs(hpath)


def mark_store(spark: SparkSession, path: str) -> None:
    """Leave a marker that this folder is a store laid out by this library."""
    fs, hpath, jvm = _fs(spark, path)
    fs.mkdirs(hpath)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, MARKER), True).close()


def latest_batch(spark: SparkSession, path: str, but: str) -> str | None:
    """The ``batch=`` folder below ``path`` that was written last, other than that of batch ``but``."""
    fs, hpath, _ = _fs(spark, path)
    found = [s for s in fs.listStatus(hpath) if s.getPath().getName().startswith("batch=")] if fs.exists(hpath) else []
    found = [s for s in found if s.getPath().getName() != f"batch={but}"]
    return max(found, key=lambda s: (s.getModificationTime(), s.getPath().getName())).getPath().toString() if found else None


def _store_days(spark: SparkSession, path: str):
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, MARKER)):
        raise ValueError(f"{path} is not a store written by this library")
    days = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("index_date="):
            try:
                days.append((dt.date.fromisoformat(name.split("=", 1)[1]), status.getPath()))
            except ValueError:
                continue
    return fs, days


def expire_days(spark: SparkSession, path: str, as_of: dt.date, days: int) -> list[dt.date]:
    """Remove whole day partitions with index_date <= as_of - days.

    Works only on a folder marked as a store by :func:`mark_store`, and only
    on its ``index_date=`` folders.  Each day goes in one directory delete,
    so readers see a day whole or not at all; expiring twice changes
    nothing.  Returns the removed days.
    """
    cutoff = as_of - dt.timedelta(days=days)
    fs, found = _store_days(spark, path)
    removed = []
    for day, p in sorted(found):
        if day <= cutoff:
            fs.delete(p, True)
            removed.append(day)
    return removed


TARGET_FILE_BYTES = 512 * 1024 * 1024
#: Days that are compacted at the same time.
DAYS_AT_ONCE = 16


def compact_days(spark: SparkSession, path: str, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite each day of a store into few files, keeping every row and its day.

    A day gets one file per ``target_file_bytes`` of its current size, so a
    large day is still rewritten by many tasks.

    The new folder counts from the moment the file that names it appears, which
    is one rename; a run that ends earlier changes nothing.  The folders it
    replaces stay, for readers that have begun, until the day expires.  Compact
    days that no new batches are written to, one run at a time.
    """
    fs, found = _store_days(spark, path)
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path

    def compact(day_path) -> None:
        live, swaps = _live_folders(fs, day_path, jvm)
        if len(live) < 2:
            return
        name = COMPACTED + uuid.uuid4().hex[:12]
        size = sum(fs.getContentSummary(folder).getLength() for folder in live)
        rows = spark.read.parquet(*[folder.toString() for folder in live]).drop("batch")
        rows.coalesce(max(1, -(-size // target_file_bytes))).write.parquet(Path(day_path, name).toString())
        publish_swap(fs, Path, day_path, swaps, [name, *(folder.getName() for folder in live)])

    # A day has few files and so few tasks: days side by side keep the cluster busy.
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(compact), [day_path for _, day_path in found]))


def publish_swap(fs, Path, day_path, number: int, names: list[str]) -> None:
    """Let the first folder of ``names`` take the place of the others, in one rename."""
    draft = Path(day_path, f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray("\n".join(names).encode()))
    out.close()
    if not fs.rename(draft, Path(day_path, f"{SWAP}{number:06d}")):
        raise RuntimeError(f"another compaction has changed {day_path.toString()}")


def upsert(spark: SparkSession, path: str, batch_df: DataFrame, batch: str, key=("topic", "partition", "offset")) -> None:
    """Merge entries into a store by record identity, touching only affected days.

    Rows whose identity is already stored in the same day are left out, so a
    replayed or overlapping batch adds nothing twice.  A record's identity
    fixes its line and arrival time, hence its day, so only the days the
    batch touches are compared.  Every call writes under a name of its own,
    made from ``batch``, so it never replaces rows that are stored already.
    """
    days = batch_df.select("index_date").distinct()
    try:
        existing = read_store(spark, path).join(days, "index_date", "left_semi").select("index_date", *key)
        fresh = batch_df.join(existing, ["index_date", *key], "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        fresh = batch_df
    write_batch(fresh.dropDuplicates(list(key)), path, f"{batch}-{uuid.uuid4().hex[:12]}")
