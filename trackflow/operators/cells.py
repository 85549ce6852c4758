"""A vector index that partitions vectors into cells and gives an upper bound on a query's dot products in each cell.

The top level has a bounded size and is broadcast. Oversized cells are split recursively, and those lower levels are
stored as tables.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, pmod, sequence, xxhash64

from trackflow.functions.matrices import ArrowColumn, slice_batches
from trackflow.functions.sampling import is_sampled
from trackflow.operators.folding import tree_aggregate
from trackflow.operators.messages import serialize_arrays, deserialize_arrays
from trackflow.sources.workspace import materialize

Decoder = Callable[[ArrowColumn], np.ndarray]

# Maximum number of elements in one score block and in the centroid matrix, respectively.
BLOCK_VALUES = 1 << 19
_CENTRE_VALUES = 1 << 19

_MAX_CLUSTERS = 4096
_MAX_SUBCLUSTERS = 64
_SAMPLES_PER_CLUSTER = 32
_CLUSTERING_STEPS = 6
_NUM_PIVOTS = 1024
_ANGLE_STEP = np.pi / 16
_ANGLES = _ANGLE_STEP * np.arange(17)


class CellIndex(NamedTuple):
    """Bounded-size summaries used to prune cells without reading their vectors.

    A cell's vectors lie in the bounding box from ``lows`` to ``highs``. They also lie in a solid of revolution around
    its unit axis: ``reaches`` holds their maximum projection onto any direction at each of a few angles to that axis.
    ``pilots`` holds the cell's pivots, the vectors with the largest projection onto the axis.
    """

    axes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    reaches: np.ndarray
    sizes: np.ndarray
    first_ids: np.ndarray
    pilots: np.ndarray
    pilot_ids: np.ndarray
    pilot_cells: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the dot product for each query and cell."""
        parallel = queries @ self.axes.T
        orthogonal = _orthogonal_norm(queries, parallel)
        # A query is a non-negative combination of the two directions that bracket its angle, and so is its bound.
        angle_bin = np.minimum(
            (np.arctan2(orthogonal, parallel) / _ANGLE_STEP).astype(int),
            len(_ANGLES) - 2,
        )
        cell_ids = np.arange(len(self.axes))
        sines = np.sin(_ANGLES)
        cosines = np.cos(_ANGLES)
        angular_bound = (
            parallel * sines[angle_bin + 1] - orthogonal * cosines[angle_bin + 1]
        ) * self.reaches[cell_ids, angle_bin]
        angular_bound += (
            orthogonal * cosines[angle_bin] - parallel * sines[angle_bin]
        ) * self.reaches[cell_ids, angle_bin + 1]
        box_bound = (
            np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T
        )
        return np.minimum(angular_bound / np.sin(_ANGLE_STEP), box_bound)

    def ranks(self, queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rank cells from 0 for each query, by the score at their maximum axial extent plus a fraction of their bound."""
        priority = (queries @ self.axes.T) * self.reaches[:, 0] + 0.15 * bounds
        return np.argsort(np.argsort(-priority, axis=1), axis=1)


class _Clusters(NamedTuple):
    """K-means centroids. Each cluster forms one cell, plus an optional second cell for its high-norm vectors.

    High-norm vectors produce most of the top dot products, so separating them usually lets a search prune the rest.
    """

    centres: np.ndarray
    rim_lengths: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "_Clusters":
        """Fit k-means on a sample. The clustering affects only pruning efficiency, never search results."""
        centroids = sample[
            np.random.default_rng(0).permutation(len(sample))[:num_clusters]
        ]
        for _ in range(_CLUSTERING_STEPS):
            chunks = np.array_split(
                sample, math.ceil(len(sample) * len(centroids) / BLOCK_VALUES)
            )
            nearest = np.concatenate(
                [_nearest_centroid(chunk, centroids) for chunk in chunks]
            )
            _, labels, sizes = np.unique(
                nearest, return_inverse=True, return_counts=True
            )
            centroids = (
                _reduce_by_cell(np.add, sample, labels, len(sizes), 0) / sizes[:, None]
            )
        norms = np.linalg.norm(sample, axis=1)
        means = np.bincount(labels, norms) / sizes
        stddevs = np.sqrt(np.bincount(labels, (norms - means[labels]) ** 2) / sizes)
        return cls(centroids, np.where(stddevs > 1e-6 * means, means + stddevs, np.inf))

    def axes(self) -> np.ndarray:
        """Return each cell's unit axis: one per cluster, followed by one per high-norm cell."""
        norms = np.linalg.norm(self.centres, axis=1, keepdims=True)
        axes = self.centres / np.where(norms > 0, norms, 1)
        return np.vstack([axes, axes[np.isfinite(self.rim_lengths)]])

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        nearest = _nearest_centroid(vectors, self.centres)
        high_norm_cells = len(self.centres) - 1 + np.isfinite(self.rim_lengths).cumsum()
        return np.where(
            np.linalg.norm(vectors, axis=1) > self.rim_lengths[nearest],
            high_norm_cells[nearest],
            nearest,
        )


def sample_rows(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Collect a deterministic sample of about ``sample_size`` out of ``row_count`` rows."""
    return (
        df.filter(is_sampled("id", sample_size / row_count, "sample"))
        .select("id", "vector")
        .toArrow()
        .sort_by("id")
    )


def index_vectors(
    vectors: DataFrame, row_count: int, dim: int, decode: Decoder, k: int
) -> tuple[DataFrame, CellIndex]:
    """Assign each stored (id, vector) row a ``cell`` and build the index, keeping ``k`` or more pivots per cell."""
    num_clusters = max(
        1, min(math.isqrt(row_count) // 4, _MAX_CLUSTERS, _CENTRE_VALUES // max(dim, 1))
    )
    sample = sample_rows(vectors, row_count, (num_clusters + 1) * _SAMPLES_PER_CLUSTER)
    clusters = _Clusters.fit(decode(sample["vector"]), num_clusters)
    axes = clusters.axes()
    pivots_per_cell = max(k, _NUM_PIVOTS // len(axes))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, BLOCK_VALUES // max(clusters.centres.shape)
        ):
            yield batch.append_column(
                "cell", pa.array(clusters.cells_of(decode(batch["vector"])), pa.int32())
            )

    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, 16 * BLOCK_VALUES // max(dim, 1)):
            members = (
                decode(batch["vector"]),
                batch["id"].to_numpy(),
                batch["cell"].to_numpy(),
            )
            yield tuple(_summarize_cells(axes, *members, pivots_per_cell))

    assigned = materialize(
        vectors.mapInArrow(assign_cells, vectors.withColumn("cell", lit(0)).schema)
    )
    index = CellIndex(
        *tree_aggregate(
            assigned,
            summarize_batches,
            lambda a, b: tuple(
                _merge_cell_summaries(CellIndex(*a), CellIndex(*b), pivots_per_cell)
            ),
        )
    )
    return assigned.withColumn(
        "cell", col("cell").cast("long")
    ), _reset_empty_cell_bounds(index)


def split_cells(
    members: DataFrame, decode: Decoder, k: int
) -> tuple[DataFrame, DataFrame]:
    """Recluster each cell into child cells, given (id, vector, cell) rows with their cell's number of ``shards``.

    Returns the members with their new cells, and a serialized :class:`CellIndex` of each parent's ``children``.
    No task processes more than one shard of a cell.
    """

    def fit_subclusters(sample: pa.Table) -> pa.Table:
        num_clusters = min(_MAX_SUBCLUSTERS, 2 * sample["shards"][0].as_py())
        clusters = _Clusters.fit(decode(sample.sort_by("id")["vector"]), num_clusters)
        return (
            sample.select(["cell", "shards"])
            .slice(0, 1)
            .append_column("clusters", [[serialize_arrays(clusters)]])
        )

    def assign_child_cells(shard: pa.Table, model: pa.Table) -> pa.Table:
        child_ids = np.zeros(shard.num_rows, np.int64)
        summaries = [None] * shard.num_rows
        if shard.num_rows:
            clusters = _Clusters(*deserialize_arrays(model["clusters"][0].as_py()))
            vectors = decode(shard["vector"])
            child_ids = clusters.cells_of(vectors)
            summaries[0] = serialize_arrays(
                _summarize_cells(
                    clusters.axes(), vectors, shard["id"].to_numpy(), child_ids, k
                )
            )
        assigned = shard.select(["id", "vector", "cell"]).append_column(
            "child", [child_ids]
        )
        return assigned.append_column("summary", pa.array(summaries, pa.binary()))

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = []
        for batch in batches:
            indexes += (
                CellIndex(*deserialize_arrays(summary.as_py()))
                for summary in batch["summary"]
            )
            indexes = [
                reduce(
                    lambda left, right: _merge_cell_summaries(left, right, k), indexes
                )
            ]
        yield pa.record_batch(
            {
                "cell": batch["cell"][:1],
                "children": [serialize_arrays(_reset_empty_cell_bounds(*indexes))],
            }
        )

    sharded = members.withColumn("shard", pmod(xxhash64("id", "cell"), "shards"))
    sample = sharded.join(
        sharded.groupBy("cell").agg(F.min("shard").alias("shard")),
        ["cell", "shard"],
        "left_semi",
    )
    models = materialize(
        sample.groupBy("cell").applyInArrow(
            fit_subclusters, "cell long, shards long, clusters binary"
        )
    )
    models_by_shard = models.withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    ).groupBy("cell", "shard")
    schema = f"{members.select('id', 'vector').schema.toDDL()}, cell long, child long, summary binary"
    assigned = materialize(
        sharded.groupBy("cell", "shard")
        .cogroup(models_by_shard)
        .applyInArrow(assign_child_cells, schema)
    )
    summaries = assigned.filter(isnotnull("summary")).select("cell", "summary")
    child_indexes = summaries.groupBy("cell").applyInArrow(
        merge_summaries, "cell long, children binary"
    )
    return assigned.select("id", "vector", child_cell_id()), child_indexes


def child_cell_id() -> Column:
    """Derive a new ``cell`` ID by hashing the parent cell ID and the ``child`` index."""
    return xxhash64("cell", "child").alias("cell")


def _reset_empty_cell_bounds(index: CellIndex) -> CellIndex:
    for bounds in (index.lows, index.highs, index.reaches):
        bounds[index.sizes == 0] = 0
    return index


def _orthogonal_norm(vectors: np.ndarray, parallel: np.ndarray) -> np.ndarray:
    """Return the norm of each vector's component orthogonal to a unit axis, padded so rounding never understates it."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)[:, None]
    return np.sqrt(np.maximum(squared_norms * (1 + 1e-12) - parallel**2, 0))


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _reduce_by_cell(
    ufunc: np.ufunc,
    values: np.ndarray,
    cell_ids: np.ndarray,
    num_cells: int,
    identity: float,
) -> np.ndarray:
    order = np.argsort(cell_ids, kind="stable")
    nonempty_cells, offsets = np.unique(cell_ids[order], return_index=True)
    reduced = np.full((num_cells, *values.shape[1:]), identity, dtype=values.dtype)
    reduced[nonempty_cells] = ufunc.reduceat(values[order], offsets)
    return reduced


def _summarize_cells(
    axes: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    cell_ids: np.ndarray,
    pivots_per_cell: int,
) -> CellIndex:
    parallel = np.einsum("ij,ij->i", vectors, axes[cell_ids])[:, None]
    projections = parallel * np.cos(_ANGLES) + _orthogonal_norm(
        vectors, parallel
    ) * np.sin(_ANGLES)
    return CellIndex(
        axes,
        _reduce_by_cell(np.minimum, vectors, cell_ids, len(axes), np.inf),
        _reduce_by_cell(np.maximum, vectors, cell_ids, len(axes), -np.inf),
        _reduce_by_cell(np.maximum, projections, cell_ids, len(axes), -np.inf),
        np.bincount(cell_ids, minlength=len(axes)),
        _reduce_by_cell(np.minimum, ids, cell_ids, len(axes), np.iinfo(ids.dtype).max),
        *_select_pivots(axes, vectors, ids, cell_ids, pivots_per_cell),
    )


def _merge_cell_summaries(
    left: CellIndex, right: CellIndex, pivots_per_cell: int
) -> CellIndex:
    pivot_candidates = (np.concatenate(pair) for pair in zip(left[-3:], right[-3:]))
    return CellIndex(
        left.axes,
        np.minimum(left.lows, right.lows),
        np.maximum(left.highs, right.highs),
        np.maximum(left.reaches, right.reaches),
        left.sizes + right.sizes,
        np.minimum(left.first_ids, right.first_ids),
        *_select_pivots(left.axes, *pivot_candidates, pivots_per_cell),
    )


def _select_pivots(
    axes: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    cell_ids: np.ndarray,
    pivots_per_cell: int,
) -> tuple:
    order = np.lexsort((ids, -np.einsum("ij,ij->i", vectors, axes[cell_ids]), cell_ids))
    selected = order[
        np.arange(len(order)) - np.searchsorted(cell_ids[order], cell_ids[order])
        < pivots_per_cell
    ]
    return vectors[selected], ids[selected], cell_ids[selected]
