"""Conversions between Arrow batches and NumPy matrices, for the linear algebra that runs inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """The elements of a list column, one row after the other."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """The length of each row of a list column."""
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False)


def to_dense_matrix(lists: ArrowColumn) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles."""
    values = flatten_lists(lists).astype(np.float64, copy=False)
    return values.reshape(len(lists), len(values) // len(lists))


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into one list per row."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as one list per row."""
    return to_list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def slice_batches[Rows: (pa.RecordBatch, pa.Table)](
    batches: Iterable[Rows], rows: int
) -> Iterator[Rows]:
    """The same rows in pieces of at most ``rows``, none of them empty."""
    rows = max(rows, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def batch_to_bytes(batch: pa.RecordBatch) -> bytes:
    """A batch with its schema as one value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def batch_from_bytes(content: bytes | np.ndarray) -> pa.RecordBatch:
    """Undo :func:`batch_to_bytes`."""
    return pa.ipc.open_stream(pa.py_buffer(content)).read_next_batch()


def top_k_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns and values of each row's ``k`` highest scores, ties by lowest column. Overwrites ``scores``."""
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), min(k, scores.shape[1])), dtype=np.intp)
    values = np.empty(columns.shape, dtype=scores.dtype)
    for place in range(columns.shape[1]):
        best = scores.argmax(axis=1)
        columns[:, place], values[:, place] = best, scores[rows, best]
        scores[rows, best] = -np.inf
    return columns, values


@dataclass(frozen=True)
class SparseRows:
    """Rows of a sparse matrix; row i holds the cells from ``starts[i]`` up to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> "SparseRows":
        """Build rows from their lengths and their cells."""
        return cls(np.append(0, np.cumsum(lengths)), columns, values)

    @classmethod
    def from_arrow(cls, vectors: ArrowColumn) -> "SparseRows":
        """Read a column of structs with ``indices`` and ``weights``."""
        indices, weights = (
            pc.struct_field(vectors, name) for name in ("indices", "weights")
        )
        return cls.of(
            list_lengths(indices), flatten_lists(indices), flatten_lists(weights)
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row of each cell."""
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def take(self, rows: np.ndarray) -> "SparseRows":
        """The given rows, in the given order."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        starts = np.append(0, np.cumsum(lengths))
        cells = np.arange(starts[-1]) + np.repeat(
            self.starts[rows] - starts[:-1], lengths
        )
        return SparseRows(starts, self.columns[cells], self.values[cells])

    def dense(self, width: int) -> np.ndarray:
        """The full matrix; cells in the same place add up."""
        cells = np.zeros(len(self) * width, dtype=self.values.dtype)
        np.add.at(cells, self.rows * width + self.columns, self.values)
        return cells.reshape(len(self), width)

    def compact(self) -> tuple[np.ndarray, np.ndarray]:
        """The columns that are in use, and the dense matrix of just those."""
        used, positions = np.unique(self.columns, return_inverse=True)
        return used, SparseRows(self.starts, positions, self.values).dense(len(used))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a dense matrix. Each row is summed on its own, so equal rows give equal results."""
        product = np.zeros((len(self), matrix.shape[1]))
        filled = np.flatnonzero(np.diff(self.starts))
        product[filled] = np.add.reduceat(
            matrix[self.columns] * self.values[:, None], self.starts[filled]
        )
        return product
