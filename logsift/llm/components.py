"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of the links ``a``, ``b`` (bigint).

    In each round every node moves to its smallest neighbour and the links move
    with it; links within one node vanish.  Nodes should be numbered at random,
    as hashes are, so that a few rounds suffice.  All tables stay distributed.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    places = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component"))
    places = stored(places, "places")
    moves = places.select(F.col("node").alias("old"), F.col("component").alias("new"))
    while True:
        moved = links.join(moves.select(F.col("old").alias("a"), F.col("new").alias("x")), "a")
        moved = moved.join(moves.select(F.col("old").alias("b"), F.col("new").alias("y")), "b")
        links = stored(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if links.isEmpty():
            return places
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy(F.col("a").alias("old")).agg(F.least(F.min("a"), F.min("b")).alias("new")), "moves")
        next_place = F.coalesce("new", "component").alias("component")
        places = stored(places.join(moves, places["component"] == moves["old"], "left").select("node", next_place), "places")
