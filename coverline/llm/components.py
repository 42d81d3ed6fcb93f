"""Distributed connected components for graphs that are too large for one machine."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.llm.running import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for edges ``a, b``. A component's id is its minimum node id.

    Each iteration merges every node into its lowest-hash neighbour and drops the resulting
    self-loops. This randomised contraction takes a logarithmic number of iterations even on a long
    chain. Each hash seed is used for two iterations, enough to contract a star graph of any size.
    """
    components = None
    edges = edges.select("a", "b")
    for iteration in count():
        min_endpoint = F.least(
            _seeded_sort_key("a", iteration // 2), _seeded_sort_key("b", iteration // 2)
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        labels = stored(
            endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))
        )
        components = (
            labels if components is None else relabel(components, "component", labels)
        )
        cross_edges = relabel(relabel(edges, "a", labels), "b", labels).filter(
            F.col("a") != F.col("b")
        )
        edges = stored(
            cross_edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
    components = stored(components)
    min_nodes = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return relabel(components, "component", stored(min_nodes))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with component ids, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("new_label")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .select(df.columns)
    )


def _seeded_sort_key(column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("node")
    )
