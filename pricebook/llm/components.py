"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``-``b``.

    Each round moves every node onto its neighbour with the least hash (or itself) and keeps the
    links between the places that are left, so the graph shrinks to nothing in about log(nodes)
    rounds. ``component`` is one node of the component. All steps are joins and aggregations whose
    tables shrink; nothing is gathered.
    """
    left = written(links.where("a <> b").select("a", "b").distinct(), "links")
    places = None
    while not left.isEmpty():
        both = left.select("a", "b").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("to")))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("to"))
        moves = written(both.groupBy("a").agg(least.alias("near"))
                        .select("a", F.least("near", own)["to"].alias("to")), "moves")
        if places is None:
            places = moves.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = places.join(moves, F.col("component") == F.col("a"), "left")
            places = written(moved.select("node", F.coalesce("to", "component").alias("component")), "places")
        starts = left.join(moves, "a").select(F.col("to").alias("from"), "b")
        ends = starts.join(moves.select(F.col("a").alias("b"), "to"), "b")
        pairs = ends.where(F.col("from") != F.col("to")) \
            .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct()
        left = written(pairs, "links")
    if places is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return places
