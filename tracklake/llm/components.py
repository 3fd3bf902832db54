"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.storage import small, stored

_HOPS = 2


def merged_labels(edges: DataFrame, folder: str) -> DataFrame:
    """A table (node, label) of the nodes in ``edges`` (a, b); connected nodes share a label.

    In each pass every node finds the lowest random rank at most two edges away,
    moves to the node that holds it and follows that node's own move twice.  The
    edges are then redrawn between the nodes reached.  A star of any size merges
    in one pass, and a pass removes a constant share of a chain's nodes.
    Every pass is written to ``folder``.
    """
    edges = stored(edges.where("a <> b").distinct(), folder, "edges-0")
    labels = None
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        near = both.groupBy("node").agg(F.min(_ranked("other", step)).alias("best"))
        near = near.select("node", F.least("best", _ranked("node", step)).alias("best"))
        near = small(stored(near, folder, f"near-{step}"))
        moves = both.join(near.toDF("other", "best"), "other").groupBy("node").agg(F.min("best")["id"].alias("label"))
        moves = small(stored(moves, folder, f"moves-{step}"))
        reached = moves
        for _ in range(_HOPS):
            reached = reached.join(moves.toDF("label", "next"), "label").select("node", F.col("next").alias("label"))
        reached = small(stored(reached, folder, f"reached-{step}"))
        if labels is None:
            labels = reached
        else:
            moved = reached.toDF("label", "next")
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
            labels = stored(labels, folder, f"labels-{step}")
        edges = (
            edges.join(reached.toDF("a", "x"), "a")
            .join(reached.toDF("b", "y"), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = stored(edges, folder, f"edges-{step}")
    return labels if labels is not None else edges.toDF("node", "label")


def _ranked(column: str, step: int) -> Column:
    return F.struct(F.xxhash64(F.col(column), F.lit(step)).alias("rank"), F.col(column).alias("id"))
