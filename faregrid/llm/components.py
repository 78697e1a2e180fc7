"""Connected components of a distributed edge list, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.sources.tables import ensure_checkpoint_dir


def _with_minimum(pairs: DataFrame) -> DataFrame:
    """Each (node, near) pair with ``low``, the smallest of the node and all its neighbours."""
    lowest = pairs.groupBy("node").agg(F.min("near").alias("_near"))
    return pairs.join(lowest, "node").withColumn("low", F.least("node", "_near")).drop("_near")


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (columns a, b); component is its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones, on the
    smallest neighbour. Only minima per node are aggregated, so a node with very many
    edges is never gathered in one place, and long chains halve from round to round.
    Edges with a null end and edges from a node to itself are ignored; no edges give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        .distinct()
        .checkpoint()
    )
    seen = None
    for _ in range(max_rounds):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return _labels(links)
        seen = state
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _with_minimum(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        small = _with_minimum(large.where("node <> near"))
        links = (
            small.select(F.col("near").alias("node"), F.col("low").alias("near"))
            .unionByName(small.select("node", F.col("low").alias("near")))
            .where("node <> near")
            .distinct()
            .checkpoint()
        )
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _labels(stars: DataFrame) -> DataFrame:
    members = stars.select("node", F.col("near").alias("component"))
    return members.unionByName(stars.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
