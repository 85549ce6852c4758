"""Tree aggregation of a DataFrame into one small NumPy result, such as a Gram matrix or a model update."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

_FAN_IN = 8
_PARTIAL_SCHEMA = "partial binary"


def add_parts(left: tuple, right: tuple) -> tuple:
    """Add two tuples of numbers or arrays element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def tree_aggregate(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]],
    merge: Callable[[Any, Any], Any] = add_parts,
) -> Any:
    """Aggregate each partition of a materialized DataFrame and merge the results; return None if there are none.

    Partial aggregates are merged on the executors in a tree, so the driver collects at most eight regardless of the
    partition count. They must consist of built-in and NumPy values whose size does not grow with the row count.
    """

    def merge_partials(partials: Iterable[Any]) -> Iterator[Any]:
        partials = iter(partials)
        for first in partials:
            yield reduce(merge, partials, first)

    def merge_and_serialize(partials: Iterable[Any]) -> Iterator[pa.RecordBatch]:
        for partial in merge_partials(partials):
            yield pa.record_batch(
                {"partial": [pickle.dumps(partial, pickle.HIGHEST_PROTOCOL)]}
            )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
        return (
            pickle.loads(partial.as_buffer())
            for batch in batches
            for partial in batch["partial"]
        )

    partials_df = df.mapInArrow(
        lambda batches: merge_and_serialize(aggregate_partition(batches)),
        _PARTIAL_SCHEMA,
    )
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), _PARTIAL_SCHEMA
        )
    return next(merge_partials(deserialize(partials_df.toArrow().to_batches())), None)
