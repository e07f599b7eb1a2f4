"""Who stood behind an address: its device at a moment, and guessed passwords.

Both questions order the events of an address.  A busy address can hold a large
share of all events, so events are ordered within each address and day, and
only one row per address and day is carried from day to day.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.props import prop_num, prop_str
from logsift.schema import RECORD_ID

LEASE_KEYS = ("lease", "mac", "duration", "state", "srcip", "action")
LOGIN_KEYS = ("srcip", "result", "user")


def device_attribution(entries: DataFrame) -> DataFrame:
    """The device that held the source address of each firewall request at that moment.

    The address's latest lease at or before the request counts, and of several in
    one second the one with the greatest hardware address, then the longest.
    ``mac`` and ``lease_start`` are null if that lease has run out or none exists.
    """
    lease = F.struct(F.col("timestamp").alias("start"), prop_str("mac").alias("mac"), prop_num("duration").alias("duration"))
    is_lease = prop_str("lease").isNotNull() & prop_str("mac").isNotNull() & prop_num("duration").isNotNull() & (prop_str("state") == "ACK")
    is_request = prop_str("srcip").isNotNull() & prop_str("action").isNotNull()
    sides = F.array(
        F.struct(prop_str("lease").alias("address"), F.coalesce(is_lease, F.lit(False)).alias("counts"), lease.alias("lease")),
        F.struct(prop_str("srcip").alias("address"), is_request.alias("counts"), F.lit(None).cast("struct<start:timestamp,mac:string,duration:double>").alias("lease")),
    )
    events = (
        entries.select(*RECORD_ID, "timestamp", F.inline(F.filter(sides, lambda side: side["counts"])))
        .drop("counts")
        .distinct()
        .withColumn("day", F.to_date("timestamp"))
        .persist(StorageLevel.DISK_ONLY)  # read twice, but parsed once
    )
    # Leases come before requests of the same second.
    order = Window.partitionBy("address", "day").orderBy("timestamp", F.col("lease").isNull(), "lease")
    today = F.last("lease", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = events.groupBy("address", "day").agg(F.max("lease").alias("newest"))
    before = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("address", "day", F.last("newest", ignorenulls=True).over(before).alias("carried"))
    found = (
        events.withColumn("today", today)
        .where(F.col("lease").isNull())
        .join(carried, ["address", "day"])
        .withColumn("held", F.coalesce("today", "carried"))
    )
    runs = F.unix_micros("timestamp") - F.unix_micros("held.start") < F.col("held.duration") * 1_000_000
    return found.select(
        *RECORD_ID, F.col("address").alias("srcip"), "timestamp",
        F.when(runs, F.col("held.mac")).alias("mac"), F.when(runs, F.col("held.start")).alias("lease_start"),
    )


def guessed_logins(entries: DataFrame, n: int = 3) -> DataFrame:
    """Successful logins that at least ``n`` failed ones from the same address directly precede.

    ``failures`` is the length of the whole run of failures, ``first_failure`` its
    start and ``users`` the number of names tried in it.
    """
    logins = (
        entries.where(prop_str("srcip").isNotNull() & prop_str("result").isin("success", "failure"))
        .select(*RECORD_ID, prop_str("srcip").alias("srcip"), prop_str("user").alias("user"), "timestamp", (prop_str("result") == "success").alias("success"))
        .distinct()
        .withColumn("day", F.to_date("timestamp"))
        .persist(StorageLevel.DISK_ONLY)  # read twice, but parsed once
    )
    # A run is numbered by the successes before it: those of earlier days and those of its own.
    earlier = Window.partitionBy("srcip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = logins.groupBy("srcip", "day").agg(F.count_if("success").alias("n"))
    before = days.select("srcip", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("srcip", "day").orderBy("timestamp", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    numbered = logins.withColumn("today", F.count_if("success").over(order)).join(before, ["srcip", "day"])
    failed = ~F.col("success")
    runs = numbered.groupBy("srcip", (F.col("today") + F.col("before")).alias("run")).agg(
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("timestamp"))).alias("first_failure"),
        F.count_distinct(F.when(failed, F.col("user"))).alias("users"),
        F.max(F.when(F.col("success"), F.struct(*RECORD_ID, "user", "timestamp"))).alias("login"),
    )
    return runs.where(F.col("login").isNotNull() & (F.col("failures") >= n)).select(
        *[F.col(f"login.{c}").alias(c) for c in RECORD_ID], "srcip", "login.user", "login.timestamp", "failures", "first_failure", "users"
    )
