"""Shuffling NumPy arrays between the shards of a table and the blocks of a matrix.

Shards and blocks are numbered nodes. A table of messages is grouped by the node that each is addressed to, and what
the nodes answer is the next table. A node reads its messages one by one, ordered by kind and sender, so its memory
does not grow with the senders and its sums do not depend on the cluster.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackflow.functions.matrices import SparseRows, slice_batches
from trackflow.session import get_parallelism

# Several computations can share one table as different jobs.
MESSAGE_SCHEMA = (
    "job long, node long, kind long, sender long, content binary, figures array<double>"
)
# The kind of message whose one array is also put in the column ``figures``, where aggregates can read it.
REPORT = -1

_ARROW_TYPES = [*[pa.int64()] * 4, pa.binary(), pa.list_(pa.float64())]
_ARROW_SCHEMA = pa.schema(
    zip((field.split()[0] for field in MESSAGE_SCHEMA.split(",")), _ARROW_TYPES)
)
_BATCH_BYTES = 8 << 20
_SHARD_BYTES = 128 << 20
_ADDED_ROWS = 4096
_MAX_PARTITIONS = 2**31 - 1


class Message(NamedTuple):
    """Arrays of some kind. The ``peer`` is the sender of an arriving message, and the recipient of a leaving one."""

    peer: int
    kind: int
    arrays: Sequence[np.ndarray]


MessageHandler = Callable[[int, int, Iterator[Message]], Iterable[Message]]


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Arrays in NumPy's own format, one after the other."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(content: bytes) -> list[np.ndarray]:
    """The arrays that :func:`pack` was given."""
    buffer, arrays = io.BytesIO(content), []
    while buffer.tell() < len(content):
        arrays.append(np.load(buffer, allow_pickle=False))
    return arrays


def to_record_batches(
    job: int, sender: int, messages: Iterable[Message]
) -> Iterator[pa.RecordBatch]:
    """What a node sends, as rows of :data:`MESSAGES`."""
    rows, size = [], 0
    for peer, kind, arrays in messages:
        rows.append(
            (
                job,
                peer,
                kind,
                sender,
                content := serialize_arrays(arrays),
                arrays[0] if kind == REPORT else None,
            )
        )
        if (size := size + len(content)) >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), _ARROW_SCHEMA)
            rows, size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _ARROW_SCHEMA)


def build_vector_shards(
    batches: Iterable[pa.RecordBatch], columns: int
) -> Iterator[pa.RecordBatch]:
    """Gather rows with a sparse ``vector`` into shards that will fetch ``columns`` doubles for each index they use.

    An index is fetched once per shard, so a shard grows until its rows and all that it fetches fill a task's share.
    """
    held, size, used = [], 0, np.zeros(0, int)
    for batch in slice_batches(batches, _ADDED_ROWS):
        held.append(batch)
        size = size + batch.nbytes
        used = np.union1d(used, SparseRows.from_arrow(batch["vector"]).columns)
        if size + 8 * columns * len(used) >= _SHARD_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size, used = [], 0, used[:0]
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def map_shards(
    rows: DataFrame,
    columns: int,
    send: Callable[[int, pa.RecordBatch], Iterable[Message]],
) -> DataFrame:
    """Cut rows into :func:`vector_shards` where they lie, numbered from 0 up with gaps; return what they send."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for count, batch in enumerate(build_vector_shards(batches, columns)):
            shard = TaskContext.get().partitionId() + count * _MAX_PARTITIONS
            yield from to_record_batches(0, shard, send(shard, batch))

    return rows.mapInArrow(run, MESSAGE_SCHEMA)


def dispatch_messages(messages: DataFrame, answer: MessageHandler) -> DataFrame:
    """Call ``answer`` with each job, node and its messages, and return all that is sent in reply."""
    tasks = get_parallelism(messages.sparkSession)
    return dispatch_local_messages(
        messages.repartitionById(tasks, expr(f"int(pmod(job + node, {tasks}))")), answer
    )


def dispatch_local_messages(messages: DataFrame, answer: MessageHandler) -> DataFrame:
    """:func:`deliver` without a shuffle, for stored messages that nodes have sent to themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (job, node), own in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            inbox = (
                Message(peer.as_py(), kind.as_py(), deserialize_arrays(content.as_py()))
                for *_, kind, peer, content in own
            )
            yield from to_record_batches(job, node, answer(job, node, inbox))

    order = ["job", "node", "kind", "sender"]
    return (
        messages.select(*order, "content")
        .sortWithinPartitions(order)
        .mapInArrow(run, MESSAGE_SCHEMA)
    )
