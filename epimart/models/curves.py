"""Helpers to collect district time series into arrays and sum statistics across districts."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from epimart.tasks.numerics import sum_batches


def collect_sorted_arrays(order_by: str, **values: Column) -> list[Column]:
    """Return aggregate expressions that collect each value into an array sorted by ``order_by``.

    Groups must be bounded in size.
    """
    row_struct = struct(
        order_by, *(value.alias(name) for name, value in values.items())
    )
    return [sort_array(collect_list(row_struct))[name].alias(name) for name in values]


def build_district_curves(periods: DataFrame, **values: Column) -> DataFrame:
    """Collect gap-free periods into one row per district, with a date-ordered array per value."""
    return periods.groupBy("district_id").agg(*collect_sorted_arrays("date", **values))


def sum_over_batches(
    curves: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum a statistic over all Arrow batches into a flat array, using one partial sum per task."""
    partial_sums = curves.mapInArrow(
        partial(sum_batches, statistic=statistic), "total binary"
    )
    return np.sum([np.frombuffer(row.total) for row in partial_sums.collect()], axis=0)
