"""Networks, of any size, that denied requests come from.

A network is heavy if it sends at least a given share of a day's requests without
those of smaller heavy networks inside it.  Only networks with that share of all
requests can be, and those are few: of one size, at most one for each share.  They
are found by counting; which of them are heavy is then settled among those few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.props import is_denied, prop_str
from logsift.schema import RECORD_ID

NETWORK_KEYS = ("action", "srcip")
IPV4 = r"^\d{1,3}(\.\d{1,3}){3}\z"
_HEAVY = "array<struct<bits:int,base:bigint,requests:bigint,own:bigint>>"


def address_number(text: Column) -> Column:
    """A dotted IPv4 address as a number; null for other text."""
    octets = F.transform(F.split(text, r"\."), lambda octet: octet.try_cast("bigint"))
    return F.when(text.rlike(IPV4) & F.forall(octets, lambda octet: octet <= 255), F.aggregate(octets, F.lit(0).cast("bigint"), lambda all_, octet: all_ * 256 + octet))


def network_text(base: Column, bits: Column) -> Column:
    """A network as its first address, a slash and its number of bits."""
    octets = [F.shiftright(base, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.concat(F.concat_ws(".", *octets), F.lit("/"), bits.cast("string"))


def heavy_networks(entries: DataFrame, percent: int = 1) -> DataFrame:
    """``day``, ``network``, ``requests`` and ``own`` of each UTC event day's heavy networks.

    ``requests`` are all from the network, ``own`` those outside smaller heavy
    networks.  Redelivered copies count once.
    """
    denied = entries.where(is_denied()).select(*RECORD_ID, F.to_date("timestamp").alias("day"), address_number(prop_str("srcip")).alias("address"))
    addresses = denied.dropna(subset="address").distinct().groupBy("day", "address").agg(F.count(F.lit(1)).alias("n"))
    size = F.lit(1).cast("bigint")
    sizes = addresses.select("day", "address", "n", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("bits"))
    block = F.call_function("shiftleft", size, 32 - F.col("bits"))
    counted = sizes.groupBy("day", "bits", (F.col("address") - F.col("address") % block).alias("base")).agg(F.sum("n").alias("requests"))
    totals = addresses.groupBy("day").agg(F.sum("n").alias("total"))
    large = counted.join(totals, "day").where(100 * F.col("requests") >= percent * F.col("total"))

    def settle(heavy: Column, network: Column) -> Column:
        width = F.call_function("shiftleft", size, 32 - network["bits"])
        inside = F.filter(heavy, lambda h: (h["base"] >= network["base"]) & (h["base"] < network["base"] + width))
        own = network["requests"] - F.aggregate(inside, F.lit(0).cast("bigint"), lambda sum_, h: sum_ + h["own"])
        found = F.struct(network["bits"].alias("bits"), network["base"].alias("base"), network["requests"].alias("requests"), own.alias("own"))
        return F.when(100 * own >= percent * network["total"], F.array_append(heavy, found)).otherwise(heavy)

    smallest_first = F.sort_array(F.collect_list(F.struct((-F.col("bits")).alias("order"), "base", "bits", "requests", "total")))
    settled = large.groupBy("day").agg(smallest_first.alias("large")).select("day", F.inline(F.aggregate("large", F.array().cast(_HEAVY), settle)))
    return settled.select("day", network_text(F.col("base"), F.col("bits")).alias("network"), "requests", "own")
