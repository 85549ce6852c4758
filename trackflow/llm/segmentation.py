"""Sample distinct SentencePiece segmentations of each text, and decode token ids back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k is equivalent to sampling
without replacement. An A* search finds those k without enumerating the rest: the priority of a set of lattice paths
is the best perturbed score within the set, sampled top-down from the set's exact probability.
"""

import heapq
import math
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from trackflow.llm.corpus import (
    slice_batches_by_bytes,
    select_id_and_text,
    lengths_to_offsets,
    concat_ranges,
)
from trackflow.llm.lattice import END, Lattice, PieceVocabulary, random_bits

SAMPLES = 3
ALPHA = 1.0

_SCHEMA = """
    doc_id long, sample int, token_ids array<int>, log_probability double, perturbed_score double,
    log_inclusion double, round_trip boolean
"""
_SLICE_BYTES = 1 << 20


class _Path(NamedTuple):
    """A segmentation's edges, the negative log probability of each of its prefixes, and its arrival time."""

    edges: np.ndarray
    costs: np.ndarray
    arrival: float


class _Branch(NamedTuple):
    """The segmentations that diverge from ``path`` at a step in ``[first, stop)`` through an edge not in ``tried``."""

    path: int
    first: int
    stop: int
    tried: tuple[int, ...] = ()


class _PerturbedAStarSearch:
    """Perturbed A* search over the lattice of one text.

    A Gumbel-perturbed log probability is the negative log of an exponential arrival time whose rate is the
    probability, so the ``agenda`` priority queue is ordered by arrival time. When a branch is expanded, one
    sub-branch, chosen in proportion to its probability, inherits the arrival time and the others arrive later. After
    a new edge, the search would therefore follow a random path straight to the end. ``draws`` holds one such path per
    sample, precomputed for all texts at once.
    """

    def __init__(
        self,
        lattice: Lattice,
        starts: np.ndarray,
        draws: list[tuple[np.ndarray, np.ndarray]],
        seed: int,
    ):
        self.lattice = lattice
        self.starts = starts
        self.draws = draws
        self.random = Random(seed)
        self.agenda: list[tuple[float, _Branch]] = []
        self.paths: list[_Path] = []
        self._complete([], 0, 0, self.random.expovariate())
        while self.agenda and len(self.paths) < len(draws):
            self._expand(*heapq.heappop(self.agenda))

    def log_inclusion(self, path: _Path) -> float:
        """Return the log probability that ``path`` arrives before the earliest unsampled path."""
        if not self.agenda:
            return 0.0
        log_rate = math.log(self.agenda[0][0]) - path.costs[-1]
        return (
            log_rate
            if log_rate < -30
            else math.log(-math.expm1(-math.exp(min(log_rate, 30))))
        )

    def _queue(
        self, branch: _Branch, parent_arrival: float, probability: float | None = None
    ) -> None:
        if probability is None:
            costs = self.paths[branch.path].costs
            probability = math.exp(-costs[branch.first]) * -math.expm1(
                costs[branch.first] - costs[branch.stop]
            )
        if probability > 0:
            heapq.heappush(
                self.agenda,
                (parent_arrival + self.random.expovariate(probability), branch),
            )

    def _expand(self, arrival: float, branch: _Branch) -> None:
        """Find the branch's best path and enqueue the remaining sub-branches."""
        lattice, (path_index, first, stop, tried) = self.lattice, branch
        edges, costs, _ = self.paths[path_index]
        sampled_cost = costs[first] - math.log1p(
            self.random.random() * math.expm1(costs[first] - costs[stop])
        )
        step = (
            int(
                costs.searchsorted(
                    min(sampled_cost, math.nextafter(costs[stop], 0)), "right"
                )
            )
            - 1
        )
        prefix_nodes = lattice.target[edges[:step]].tolist()
        unit = prefix_nodes.count(END)
        node = (
            prefix_nodes[-1]
            if prefix_nodes and prefix_nodes[-1] != END
            else self.starts[unit]
        )
        candidates = [
            edge
            for edge in range(*lattice.first_edge[node : node + 2])
            if edge not in (edges[step], *tried)
        ]
        weights = lattice.probability[candidates].tolist()
        choice = self.random.choices(range(len(candidates)), weights)[0]
        del weights[choice]
        self._queue(_Branch(path_index, first, step), arrival)
        self._queue(_Branch(path_index, step + 1, stop), arrival)
        remaining_probability = math.exp(-costs[step]) * sum(weights)
        self._queue(
            _Branch(path_index, step, step + 1, (*tried, candidates[choice])),
            arrival,
            remaining_probability,
        )

        new_edges = [candidates[choice]]
        while (node := lattice.target[new_edges[-1]]) != END:
            edge, uniform_draw = lattice.first_edge[node], self.random.random()
            while uniform_draw >= lattice.cumulative[edge]:
                edge += 1
            new_edges.append(edge)
        self._complete([edges[:step], new_edges], step + 1, unit + 1, arrival)

    def _complete(
        self, prefix: list, fixed_steps: int, unit: int, arrival: float
    ) -> None:
        """Complete a path from ``unit`` with the next draw, and enqueue the other paths that share its fixed steps."""
        sampled_edges, offsets = self.draws[len(self.paths)]
        edges = np.concatenate([*prefix, sampled_edges[offsets[unit] : offsets[-1]]])
        costs = np.zeros(len(edges) + 1)
        self.lattice.cost.take(edges).cumsum(out=costs[1:])
        self.paths.append(_Path(edges, costs, arrival))
        self._queue(_Branch(len(self.paths) - 1, fixed_steps, len(edges)), arrival)


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: PieceVocabulary, num_samples: int, alpha: float
) -> pa.RecordBatch:
    texts = pc.if_else(
        pc.equal(batch["text"], ""),
        "",
        pc.binary_join_element_wise("", batch["text"], " "),
    )
    units, bounds = vocabulary.cut_into_units(texts)
    lattice = Lattice(vocabulary, units.dictionary, alpha)
    starts = lattice.start[units.indices.to_numpy()]
    seeds = batch["seed"].to_numpy().view(np.uint64)
    counts = np.diff(bounds)
    unit_seeds = np.repeat(seeds, counts)
    positions = num_samples * concat_ranges(np.zeros_like(counts), counts)
    draws = [
        lattice.draw_paths(starts, random_bits(unit_seeds, positions + sample))
        for sample in range(num_samples)
    ]

    results = []
    for row, (seed, first, stop) in enumerate(
        zip(seeds.tolist(), bounds.tolist(), bounds[1:].tolist())
    ):
        row_draws = [(edges, offsets[first : stop + 1]) for edges, offsets in draws]
        search = _PerturbedAStarSearch(lattice, starts[first:stop], row_draws, seed)
        for rank, path in enumerate(search.paths, 1):
            scores = (
                0.0 - path.costs[-1],
                -math.log(path.arrival),
                search.log_inclusion(path),
            )
            results.append((row, rank, lattice.piece.take(path.edges), *scores))
    rows, ranks, pieces, *scores = zip(*results)
    rows = pa.array(rows)
    ids = np.concatenate(pieces)
    offsets = lengths_to_offsets(np.array([len(seq) for seq in pieces]))
    round_trip = pc.equal(
        vocabulary.spell(ids, offsets), texts.cast(pa.large_binary()).take(rows)
    )
    token_ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
    columns = [
        batch["doc_id"].take(rows),
        pa.array(ranks, pa.int32()),
        token_ids,
        *map(pa.array, scores),
        round_trip,
    ]
    return pa.record_batch(columns, [field.split()[0] for field in _SCHEMA.split(",")])


def sample_segmentations(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    num_samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``num_samples`` segmentations of each whole text without replacement. Requires no shuffle.

    Each row has ``doc_id``, the 1-based ``sample`` number, ``token_ids``, ``log_probability``, ``perturbed_score``
    and ``round_trip``, which is true if the ids decode to the original text. ``log_inclusion`` is the log probability
    of being sampled; weighting by probability divided by inclusion probability gives unbiased estimates. A smaller
    ``alpha`` makes unusual segmentations more likely. Texts are prefixed with one space and are not normalised.

    The noise depends only on ``seed`` and ``doc_id``, so reruns, task retries and duplicate rows give the same
    results; all null ids share one seed. A text with fewer segmentations than requested returns all of them, each
    with inclusion probability 1, so a null or empty text yields one row with no tokens.
    """
    if num_samples < 1:
        raise ValueError("At least one segmentation must be sampled")
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        vars(vocabulary)
    )

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", _SLICE_BYTES):
            yield _sample_batch(
                batch, PieceVocabulary(**broadcast_vocabulary.value), num_samples, alpha
            )

    return (
        select_id_and_text(documents)
        .withColumn("seed", xxhash64(lit(seed), "doc_id"))
        .mapInArrow(sample, _SCHEMA)
    )


def decode(token_ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode token ids to text, removing the leading space added by encoding.

    Null input returns null. Control pieces decode to an empty string, null and out-of-vocabulary ids map to the
    unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
        )
        text_bytes = vocabulary.spell(
            ids, lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in text_bytes.to_pylist()
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    return decode_batch(token_ids)
