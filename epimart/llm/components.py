"""Distributed connected components for graphs that need not fit on a single machine."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from epimart.llm.frames import materialize_and_count, broadcast_if_small
from epimart.llm.tasks.union_find import contract


def connected_components(edges_df: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Compute connected components from edges between ``node`` and ``root``.

    Each node is returned with the smallest node of its component as ``root``; that smallest node
    gets no row of its own. Each iteration hash-partitions the edges by their larger endpoint into
    buckets of about ``task_links`` edges, contracts each bucket to stars with union-find, and
    applies pointer jumping. Path lengths shrink geometrically, and the edges into a high-degree
    root are never grouped together, which avoids skew.
    """
    edges_df, n_edges = materialize_and_count(edges_df)
    # Hash both endpoints at first, as one node may be the larger endpoint of any number of edges.
    partition_key = xxhash64("node", "root")
    while n_edges:
        bucket = pmod(partition_key, lit(math.ceil(n_edges / task_links)))
        grouped = edges_df.withColumn("share", bucket).groupBy("share")
        edges_df, n_edges = materialize_and_count(
            grouped.applyInArrow(contract, "node long, root long")
        )
        if _is_star_forest(edges_df):
            break
        # Materialize first: Spark only splits a high-degree root's skewed partition in a plain join.
        parents_df = broadcast_if_small(
            edges_df.groupBy("node").agg(F.min("root")).toDF("root", "above"), 32
        )
        edges_df = edges_df.join(parents_df, "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )
        partition_key = xxhash64("node")
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether no node has multiple roots or is both a leaf and a root."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_leaf") == 1) & (col("n") > 1)).isEmpty()
