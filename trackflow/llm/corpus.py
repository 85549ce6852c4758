"""Shared helpers for corpus operators: tokenization, fold assignment, row keys and size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    xxhash64,
)

from trackflow.functions import quoted
from trackflow.operators.ordering import top_k_per_group

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# All row keys use this exact type; join keys that differ even in nullability would reshuffle both sides.
ROW_KEY_TYPE = "struct<doc_id:long,checksum:long>"


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column_name), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a higher-order array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return struct(*map(quoted, df.columns))


def row_key(*extra_columns: str) -> Column:
    """Build a compact key that identifies a document even with a null or duplicate id. Keys sort by id, nulls first."""
    return struct("doc_id", xxhash64(text_or_empty(), *extra_columns)).cast(
        ROW_KEY_TYPE
    )


def join_documents(
    documents: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Join ``selected_keys`` to the documents on ``key``, adding each matching document as the struct ``row``.

    Documents are deterministically deduplicated by key. Partial deduplication runs before the shuffle, and the join
    reuses that partitioning, so texts are shuffled only once.
    """
    keyed = documents.select(key.alias("key"), row_as_struct(documents).alias("row"))
    tiebreaker = col("row").dropFields("text").cast("string")
    return (
        top_k_per_group(keyed, ["key"], [tiebreaker], 1)
        .drop("place")
        .join(selected_keys, "key")
    )


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``column`` values, excluding the last row, total less than ``max_bytes``."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // max_bytes))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array; the inverse of :func:`binary_array`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
