"""Grouping of districts with correlated infection curves."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from epimart.models.curves import build_district_curves
from epimart.operators.panel import Panel
from epimart.runtime import materialize, materialize_with_metrics
from epimart.tasks.numerics import best_matches


def group_correlated_districts(panel: Panel, block_size: int = 1024) -> DataFrame:
    """Group districts by linking each to its nearest neighbor by monthly case correlation."""
    curves = build_district_curves(panel.periods("month"), curve=col("num_cases"))
    return find_connected_components(find_nearest_neighbors(curves, block_size))


def find_nearest_neighbors(curves: DataFrame, block_size: int) -> DataFrame:
    """Return each district's ``nearest_id``, or null if its curve is constant or has no candidate.

    The search is exact but avoids a cross join of districts. Curves are hashed into blocks, and a
    task compares two blocks with one matrix multiplication, emitting only each curve's best match.
    """
    curves, metrics = materialize_with_metrics(curves, districts=count("*"))
    n_blocks = max(1, math.ceil(metrics["districts"] / block_size))
    block_id = pmod(xxhash64("district_id"), lit(n_blocks))
    matches = (
        curves.filter(array_min("curve") < array_max("curve"))
        .withColumn("block", block_id)
        .withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
        .groupBy(least("block", "other"), greatest("block", "other"))
        .applyInArrow(best_matches, "district_id int, nearest_id int, score double")
    )
    sort_key = when(isnotnull("score"), struct(-col("score"), "nearest_id"))
    candidates = matches.unionByName(
        curves.select("district_id"), allowMissingColumns=True
    )
    nearest_id = min_by("nearest_id", sort_key).alias("nearest_id")
    return candidates.groupBy("district_id").agg(nearest_id)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Add the minimum ID and size of each connected component in the ``nearest_id`` graph.

    Similarity is symmetric, so every path ends in a pair of mutual nearest neighbors that
    identifies the component. Pointer jumping replaces each district's target with its target's
    target, so a path of length n takes about log2(n) iterations.
    """
    target = coalesce("nearest_id", "district_id")
    pair_id = least("district_id", target)
    pointers = materialize(edges.withColumns({"target": target, "pair": pair_id}))
    changed = True
    while changed:
        successors = pointers.selectExpr("district_id AS via", "target", "pair")
        updated = pointers.selectExpr(
            "district_id", "nearest_id", "target AS via"
        ).join(successors, "via")
        pointers, metrics = materialize_with_metrics(
            updated, moved=count_if(col("target") != col("via"))
        )
        changed = metrics["moved"] > 0
    components = pointers.groupBy("pair").agg(
        F.min("district_id").alias("group_id"), count("*").alias("group_size")
    )
    return pointers.join(components, "pair").select(
        "district_id", "nearest_id", "group_id", "group_size"
    )
