"""Connected components of the address graph that denied traffic draws.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
every round is a few joins and aggregations over the edge list, the number
of rounds grows with the logarithm of the graph size rather than its
diameter.  Rows that share a node are joined in several parts, so a hub's
neighbours and a large component's members are spread over many tasks.  Each
round's edges are checkpointed to the session's checkpoint folder, which
keeps the lineage short and lets a lost executor recompute one round only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.props import is_denied, prop_str
from logsift.schema import RECORD_ID
from logsift.session import shared_root

#: Tasks that the rows of one node are dealt over in a join.
PARTS = 16
GRAPH_KEYS = ("action", "srcip", "dstIp")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("src"), F.col("v").alias("dst")).unionByName(
        edges.select(F.col("v").alias("src"), F.col("u").alias("dst"))
    )


def _join_in_parts(rows: DataFrame, per_key: DataFrame, key: str, by: str) -> DataFrame:
    """Join ``rows`` with the one row that ``per_key`` has for each key.

    A key's rows are dealt over parts by a hash of ``by``, and the key's one row is
    copied to each part, so no key has to fit one task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    copied = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copied, [key, "_part"]).drop("_part")


def large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour."""
    s = _both_ways(edges)
    m = s.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = _join_in_parts(s, m, "src", "dst").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("u"), F.col("m").alias("v")
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    o = edges.select(F.greatest("u", "v").alias("src"), F.least("u", "v").alias("dst"))
    m = o.groupBy("src").agg(F.min("dst").alias("m"))
    linked = _join_in_parts(o, m, "src", "dst").select(F.col("dst").alias("u"), F.col("m").alias("v"))
    own = m.select(F.col("src").alias("u"), F.col("m").alias("v"))
    out = linked.unionByName(own)
    return out.where(F.col("u") != F.col("v")).distinct()


def _same(a: DataFrame, b: DataFrame) -> bool:
    """True when two distinct edge sets are equal (one outer join)."""
    left = a.withColumn("_in_a", F.lit(True))
    right = b.withColumn("_in_b", F.lit(True))
    diff = left.join(right, ["u", "v"], "full_outer").where(F.col("_in_a").isNull() | F.col("_in_b").isNull())
    return diff.isEmpty()


def components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(address, component, size) for every node; component = smallest address.

    ``edges`` has columns u, v (undirected, distinct); ``nodes`` one column
    ``address`` holding every node, including ones without edges.
    """
    shared_root(edges.sparkSession)
    current = edges.where(F.col("u") != F.col("v")).select("u", "v").distinct().checkpoint()
    while True:
        nxt = small_star(large_star(current)).checkpoint()
        settled = _same(current, nxt)
        current = nxt
        if settled:
            break
    # Settled edges form stars around each component's smallest address.
    lowest = _both_ways(current).groupBy("src").agg(F.min("dst").alias("low"))
    labelled = nodes.join(lowest, nodes["address"] == lowest["src"], "left").select(
        "address", F.least(F.coalesce("low", "address"), F.col("address")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return _join_in_parts(labelled, sizes, "component", "address").select("address", "component", "size")


def contact_graph(entries: DataFrame, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """Edges (srcip, dstIp) of denied traffic and the set of their addresses."""
    d = entries.where(is_denied() & prop_str("srcip").isNotNull() & prop_str("dstIp").isNotNull())
    pairs = d.select(*RECORD_ID, prop_str("srcip").alias("u"), prop_str("dstIp").alias("v"))
    if distinct:
        pairs = pairs.distinct()
    edges = pairs.select("u", "v").distinct().persist(StorageLevel.DISK_ONLY)  # read several times, but parsed once
    nodes = edges.select(F.col("u").alias("address")).unionByName(
        edges.select(F.col("v").alias("address"))
    ).distinct()
    return edges, nodes


def host_contact_components(entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Addresses linked through denied traffic, grouped into connected components."""
    edges, nodes = contact_graph(entries, distinct)
    return components(edges, nodes)
