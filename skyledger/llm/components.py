"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import broadcast_if_small
from skyledger.storage.scratch import materialize


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, leaving unmatched nodes unchanged."""
    joined = df.join(labels.toDF(column, "replacement"), column, "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).select(
        df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`node`, `partner`) with its `component`, the smallest reachable node.

    Each iteration contracts every node into its smallest neighbour and materializes the remaining edges. Node ids
    should be hashes: with random ordering the graph shrinks by a constant factor per iteration, and a star graph
    collapses in two iterations.
    """
    contractions = []
    while not edges.isEmpty():
        endpoints = edges.select(
            F.explode(F.array("node", "partner")).alias("end"),
            F.least("node", "partner").alias("low"),
        )
        mapping = broadcast_if_small(
            endpoints.groupBy(F.col("end").alias("node")).agg(
                F.min("low").alias("component")
            )
        )
        contractions.append(mapping)
        remaining = _relabel(
            _relabel(edges, "node", mapping), "partner", mapping
        ).filter(F.col("node") != F.col("partner"))
        edges = materialize(remaining.distinct())

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels
