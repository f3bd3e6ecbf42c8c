"""Connected components of a graph held as a DataFrame of edges.

Contraction: each round every label hooks onto the least label next to it in
the order of their hashes, jumps to its parent's parent, and the edges are
rewritten between the new labels. Edges inside one label vanish. In a random
order chains of hooks are short whatever the shape of the graph, so the labels
left shrink by a constant factor per round: a star settles in two rounds, a path
of thousands of nodes in about ten. Rounds go on until no edge is left; then
each component takes its least node as label.

Each round is checkpointed to the session's shared checkpoint folder, so the
lineage stays short and a lost executor repeats one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastry.storage import shared_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that has an edge with the least node of its component.

    ``a`` and ``b`` name the two ends of an edge: any orderable type, one row
    per edge in either direction. Repeats, loops and null ends are harmless.
    Returns ``node`` and ``label``; nodes without an edge to another node are
    not in it, so callers left-join it and keep such nodes as their own label.
    """
    shared_root(edges.sparkSession)
    edges = _tidy(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))).checkpoint()
    steps = []
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        hooks = both.groupBy("node").agg(F.min(_drawn("other")).alias("least")).select(
            "node", F.least(_drawn("node"), "least")["id"].alias("parent")).checkpoint()
        parents = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("label"))
        step = hooks.join(parents, "parent").select("node", "label").checkpoint()
        steps.append(step)
        edges = _tidy(edges.join(_renamed(step, "a"), "a").join(_renamed(step, "b"), "b")
                      .select(F.col("a_label").alias("a"), F.col("b_label").alias("b"))).checkpoint()
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = steps.pop()
    while steps:  # from the last round back, each a short plan of its own
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("later"))
        labels = steps.pop().join(later, "label", "left").select(
            "node", F.coalesce("later", "label").alias("label")).checkpoint()
    least = labels.groupBy("label").agg(F.least(F.min("node"), "label").alias("least"))
    return labels.join(least, "label").select("node", F.col("least").alias("label"))


def _drawn(node: str) -> Column:
    """A node behind its place in the random order."""
    return F.struct(F.xxhash64(node).alias("place"), F.col(node).alias("id"))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _renamed(step: DataFrame, end: str) -> DataFrame:
    return step.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
