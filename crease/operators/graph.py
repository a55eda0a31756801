"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it reaches.

    Returns ``node`` and ``component``.  Edges with a null end and loops are ignored, so
    a node that has no other edges is absent.

    In each round every root hooks onto its smallest smaller neighbour, chains of hooks
    are shortened by pointer jumping, and the edges are rewritten between the roots that
    remain.  A round at least halves the roots of every unfinished component, so long
    chains take few rounds; it ends when no edge is left.  Each round's tables are
    written to the shared folder, which bounds the lineage and lets Spark split a hub's
    rows.
    """
    spark = edges.sparkSession
    root = new_work_dir(spark, "components")

    def stored(frame: DataFrame) -> DataFrame:
        path = f"{root}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    def between(frame: DataFrame) -> DataFrame:
        """Distinct edges from the larger to the smaller end."""
        ends = frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("apart"))
        return ends.filter("apart").select("a", "b").distinct()

    edges = stored(between(edges))
    labels = None
    while not edges.isEmpty():
        hooks = stored(edges.groupBy("a").agg(F.min("b").alias("b")))
        while True:
            above = hooks.select(F.col("a").alias("b"), F.col("b").alias("top"))
            jumped = stored(
                hooks.join(above, "b", "left").select("a", F.coalesce("top", "b").alias("b"), F.col("top").isNotNull().alias("moved"))
            )
            hooks = jumped.select("a", "b")
            if jumped.filter("moved").isEmpty():
                break
        left = hooks.select("a", F.col("b").alias("new_a"))
        right = hooks.select(F.col("a").alias("b"), F.col("b").alias("new_b"))
        moved = edges.join(left, "a", "left").join(right, "b", "left")
        edges = stored(between(moved.select(F.coalesce("new_a", "a").alias("a"), F.coalesce("new_b", "b").alias("b"))))
        if labels is None:
            labels = hooks
        else:
            later = hooks.select(F.col("a").alias("b"), F.col("b").alias("top"))
            labels = labels.join(later, "b", "left").select("a", F.coalesce("top", "b").alias("b")).union(hooks)
            labels = stored(labels)
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = labels.select(F.col("b").alias("a")).distinct()
    return labels.union(roots.select("a", F.col("a").alias("b"))).select(
        F.col("a").alias("node"), F.col("b").alias("component")
    )
