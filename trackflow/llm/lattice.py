"""SentencePiece vocabularies and the segmentation lattice for a batch of texts."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from trackflow.llm.corpus import (
    binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    run_starts,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# Terminal node shared by all paths through a unit.
END = 0

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])
# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_CONSTANTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def random_bits(seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 outputs for the given seeds and sequence positions."""
    state = seeds + (positions.astype(np.uint64) + 1) * _SPLITMIX_CONSTANTS[0]
    for shift, multiplier in zip((30, 27), _SPLITMIX_CONSTANTS[1:]):
        state ^= state >> shift
        state *= multiplier
    return state ^ (state >> 31)


@dataclass(frozen=True)
class PieceVocabulary:
    """The pieces of a SentencePiece model as UTF-8 bytes, with their log probabilities and a lookup trie.

    State 0 is the trie root. The transition ``256 * state + byte`` at index ``i`` of ``steps`` goes to state ``i + 1``.
    """

    surfaces: pa.Array
    log_probabilities: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray
    steps: pd.Index
    piece_at: np.ndarray
    inseparable: np.ndarray

    @classmethod
    def load(cls, model_path: str | None = None) -> "PieceVocabulary":
        """Load a model with byte fallback, defaulting to the one in ``TOKENIZER_DIR``.

        Unigram models provide log probabilities. BPE models only provide ranks, so a Zipf distribution is assumed.
        """
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, byte_ids.tolist())):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        surfaces = [
            model.decode([piece]).encode() if model.is_unknown(piece) else b""
            for piece in range(len(model))
        ]
        for byte, piece in enumerate(byte_ids):
            surfaces[piece] = bytes([byte])

        transitions = {}
        end_states = []
        inseparable = np.zeros((256, 256), bool)
        inseparable[:, _CHARACTER_BYTES == 0] = True
        for piece in regular_ids:
            surfaces[piece], state = (
                model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode(),
                0,
            )
            for byte in surfaces[piece]:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            for pair in pairwise(surfaces[piece]):
                inseparable[pair] = True
            end_states.append(state)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[end_states] = regular_ids

        scores = np.array([model.get_score(piece) for piece in regular_ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_probs = np.full(len(model), scores.min())
        log_probs[regular_ids] = scores
        surface_array = pa.array(surfaces, pa.large_binary())
        return cls(
            surface_array,
            log_probs,
            model.unk_id(),
            byte_ids,
            pd.Index(list(transitions)),
            piece_at,
            inseparable,
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of piece ids to bytes."""
        data, piece_offsets = bytes_and_offsets(self.surfaces.take(ids))
        return binary_array(data, piece_offsets[offsets])

    def cut_into_units(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at boundaries that no piece can span. Return the units and each text's offset into them."""
        data, offsets = bytes_and_offsets(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )


class Lattice:
    """Segmentation lattice for a set of distinct units. A text's lattice concatenates those of its units.

    A node is a byte position in a unit, and its edges ``first_edge[node]`` to ``first_edge[node + 1]`` are the pieces
    that can start there. A path's probability is proportional to the product of its piece probabilities raised to
    ``alpha``. An edge's ``probability`` is conditional on its source node and accounts for all possible
    continuations; its ``cost`` is the negative log of that probability.
    """

    def __init__(self, vocabulary: PieceVocabulary, units: pa.Array, alpha: float):
        data, offsets = bytes_and_offsets(units)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        # Number nodes by distance from the end of the unit, so edges always point to lower-numbered nodes.
        positions = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        bytes_left = bytes_left[positions]
        node_ids = np.zeros(len(data) + 1, np.intp)
        node_ids[positions] = np.arange(1, len(data) + 1)
        self.start = node_ids[offsets[:-1]]

        matches = _match_pieces(vocabulary, data, positions, bytes_left)
        degrees = np.bincount(
            np.concatenate([idx for idx, _, _ in matches]), minlength=len(data)
        )
        bounds = lengths_to_offsets(degrees)
        self.first_edge = np.concatenate([[0], bounds])
        self.piece = np.empty(bounds[-1], np.int32)
        self.target = np.empty(bounds[-1], np.intp)
        next_edge = bounds[:-1].copy()
        for idx, pieces, length in matches:
            self.piece[next_edge[idx]] = pieces
            self.target[next_edge[idx]] = np.where(
                bytes_left[idx] > length, node_ids[positions[idx] + length], END
            )
            next_edge[idx] += 1

        weights = alpha * vocabulary.log_probabilities[self.piece]
        backward = np.zeros(len(data) + 1)
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(bytes_left)).tolist(), len(data)]
        ):
            edges = slice(bounds[start], bounds[stop])
            weights[edges] += backward[self.target[edges]]
            backward[start + 1 : stop + 1] = np.logaddexp.reduceat(
                weights[edges], bounds[start:stop] - bounds[start]
            )
        self.cost = np.repeat(backward[1:], degrees) - weights
        self.probability = np.exp(-self.cost)

        self.cumulative, idx = self.probability.copy(), np.arange(len(data))
        for slot in range(1, degrees.max(initial=0)):
            idx = idx[degrees[idx] > slot]
            self.cumulative[bounds[idx] + slot] += self.cumulative[
                bounds[idx] + slot - 1
            ]
        self.cumulative[bounds[1:] - 1] = np.inf

    def draw_paths(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its unit. Return the flattened edges and per-path offsets."""
        path_ids = np.arange(len(nodes))
        lengths = np.zeros(len(nodes), np.intp)
        steps = []
        while len(path_ids):
            uniform = (random_bits(seeds, np.array([len(steps)])) >> 11).view(
                np.int64
            ) * 2.0**-53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(uniform >= self.cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[uniform[pending] >= self.cumulative[edges[pending]]]
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != END)
            path_ids = path_ids[active]
            nodes = nodes[active]
            seeds = seeds[active]
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.intp)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        return paths, offsets


def _match_pieces(
    vocabulary: PieceVocabulary,
    data: np.ndarray,
    positions: np.ndarray,
    bytes_left: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Return vocabulary matches as ``(indices into positions, piece ids, length)`` tuples, longest first.

    Characters without a single-character piece use byte fallback.
    """
    matches = []
    idx = np.arange(len(positions))
    states = np.zeros(len(positions), np.int64)
    char_lengths = _CHARACTER_BYTES[data[positions]]
    needs_fallback = np.ones(len(positions), bool)
    while len(idx):
        length = len(matches) + 1
        states = (
            vocabulary.steps.get_indexer(
                256 * states + data[positions[idx] + length - 1]
            )
            + 1
        )
        pieces = vocabulary.piece_at[states]
        matched = np.flatnonzero(pieces >= 0)
        matches.append((idx[matched], pieces[matched], length))
        needs_fallback[idx[matched]] &= char_lengths[idx[matched]] != length
        active = np.flatnonzero((states > 0) & (bytes_left[idx] > length))
        idx, states = idx[active], states[active]
    idx = np.flatnonzero(needs_fallback)
    return [*reversed(matches), (idx, vocabulary.byte_ids[data[positions[idx]]], 1)]
