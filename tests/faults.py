"""Fault injection helpers for Spark tasks and warehouse commits."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame

from epimart.storage.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    pass


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after its last batch."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def crash_at_commit(number: int, committed: bool):
    """Fail commit `number` (1-based) in the block: after the write if `committed`, else before."""
    original_publish = Warehouse.publish
    commit_counter = count(1)

    def publish_or_crash(*args, **kwargs):
        if next(commit_counter) != number:
            return original_publish(*args, **kwargs)
        if committed:
            original_publish(*args, **kwargs)
        raise InjectedFailure("planned crash")

    with mock.patch.object(Warehouse, "publish", publish_or_crash):
        yield
