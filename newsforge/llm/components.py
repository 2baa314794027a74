"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newsforge.llm.shared_folder import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Every node's smallest neighbour or itself."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    return both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _stars(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on the smallest node it knows."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = both.join(_nearest(edges), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
    ordered = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = ordered.groupBy("a").agg(F.min("b").alias("low"))
    return ordered.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge")).select("edge.*").where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``edges`` (``a``, ``b``).

    Edges are rehung on ever smaller nodes until nothing changes, in a number of
    rounds that grows with the logarithm of the longest path. No round gathers the neighbours of a
    node. Roots themselves have no row; loops are ignored.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = state(edges)
    while before[0]:
        edges = stored(_stars(edges), "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
