"""One shard of an n-gram model: a trie with Elias-Fano encoded levels and quantized probabilities.

N-grams are stored in reverse word order, so one traversal finds the longest known suffix of any n-gram. Each node
stores the smoothed probability of its n-gram and the probability of that n-gram as a context for any next word. A
word's conditional probability is its n-gram probability divided by the previous position's context probability. A
text's log probability is therefore the sum of the per-position log differences, each of which needs only one shard.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from trackflow.llm.corpus import lengths_to_offsets, run_starts
from trackflow.llm.succinct import (
    EliasFano,
    decode_varints,
    encode_elias_fano,
    encode_varints,
)

# Probabilities are stored as 16-bit negative log10 values, quantized with this step size.
QUANTIZATION_STEP = 2.0**-11


@dataclass(frozen=True)
class Smoothing:
    """Hierarchical Dirichlet smoothing with count merging.

    A context's counts are added to those of the next shorter context, scaled by ``discount``. Bigram counts are added
    to ``prior`` pseudocounts that follow the unigram distribution, which itself uses add-0.5 smoothing.
    """

    order: int = 3
    prior: float = 3000.0
    discount: float = 0.5

    def __post_init__(self) -> None:
        if self.order < 2 or self.prior <= 0 or self.discount <= 0:
            raise ValueError(
                "Smoothing needs an order of two or more, and a positive prior and discount"
            )

    def weight(self, length: int) -> float:
        """Return the weight of one occurrence of an n-gram of ``length`` words (at least two)."""
        return self.discount ** (2 - length)


@dataclass(frozen=True)
class Estimator:
    """Smoothing parameters and training corpus totals that every shard uses to estimate probabilities."""

    smoothing: Smoothing
    tokens: int
    distinct_tokens: int

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities, treating all out-of-vocabulary words as one token."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1))

    def context_mass(self, count: np.ndarray | int) -> np.ndarray | float:
        """Return the merged count of a context whose suffixes each occurred ``count`` times."""
        return self.smoothing.prior + count * sum(
            map(self.smoothing.weight, range(2, self.smoothing.order + 1))
        )

    def word_masses(
        self, counts: np.ndarray, is_end_token: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return merged counts of words as unigrams and as contexts. The end token also serves as the start context."""
        context_mass = np.where(
            is_end_token, self.context_mass(counts), self.smoothing.prior + counts
        )
        return self.smoothing.prior * self.unigram(counts), context_mass

    def quantise(self, mass: np.ndarray) -> np.ndarray:
        """Convert merged counts to quantized negative log10 probabilities."""
        return np.rint(
            np.log10(self.context_mass(self.tokens) / mass) / QUANTIZATION_STEP
        ).astype(np.uint16)


class SharedVocabulary(NamedTuple):
    """Vocabulary shared by all shards: frequent-word counts indexed by code, and the end-of-text token's code.

    The end-of-text token also pads the context before a text's first word.
    """

    frequent_counts: np.ndarray
    end_code: int

    def counts(self, codes: np.ndarray, fallback_counts: np.ndarray) -> np.ndarray:
        """Return the shared counts for frequent words and ``fallback_counts`` for the rest."""
        counts = fallback_counts.astype(np.int64)
        is_frequent = codes < len(self.frequent_counts)
        counts[is_frequent] = self.frequent_counts[codes[is_frequent]]
        return counts


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    vocab: SharedVocabulary,
    estimator: Estimator,
) -> pa.RecordBatch:
    """Build the trie levels from n-grams given as rows of word codes in reverse order.

    All n-grams that end in the same two words, or in the same infrequent word, must be passed in the same call.
    """
    smoothing = estimator.smoothing
    words, codes = pd.factorize(ngrams.ravel(), sort=True)
    words = words.reshape(ngrams.shape)
    nodes = words[:, 0]
    is_end_token = codes == vocab.end_code
    node_counts = vocab.counts(codes, np.bincount(nodes, counts, len(codes)))
    mass, context_mass = estimator.word_masses(node_counts, is_end_token)
    level = {
        "words": encode_varints(np.diff(codes, prepend=0))[0].tobytes(),
        "pointers": encode_elias_fano(lengths_to_offsets(node_counts)),
    }
    levels = []
    for length in range(2, smoothing.order + 1):
        ngram_probs, context_probs = (
            estimator.quantise(values).tobytes() for values in (mass, context_mass)
        )
        levels.append(
            {**level, "probability": ngram_probs, "as_context": context_probs}
        )
        children, nodes = np.unique_inverse(nodes * len(codes) + words[:, length - 1])
        parents, child_words = np.divmod(children, max(len(codes), 1))
        # Offset each sibling group's word ids by the preceding value to form one increasing sequence for Elias-Fano.
        deltas = np.where(
            run_starts(parents), child_words + 1, np.diff(child_words, prepend=0)
        )
        pointers = lengths_to_offsets(np.bincount(parents, minlength=len(mass)))
        level = {
            "words": encode_elias_fano(lengths_to_offsets(deltas)),
            "pointers": encode_elias_fano(pointers),
        }
        node_counts = np.bincount(nodes, counts, len(children))
        mass = mass[parents] + smoothing.weight(length) * node_counts
        is_end_token = is_end_token[parents]
        context_mass = (
            context_mass[parents]
            + smoothing.weight(length + 1) * node_counts * ~is_end_token
        )
    levels.append(
        {**level, "probability": estimator.quantise(mass).tobytes(), "as_context": b""}
    )
    return pa.RecordBatch.from_pylist(
        levels, pa.schema([(name, pa.large_binary()) for name in _TrieLevel._fields])
    )


class _TrieLevel(NamedTuple):
    """Encoded arrays of one trie level. At level 0, ``words`` holds word codes and ``pointers`` cumulative counts."""

    words: np.ndarray
    pointers: np.ndarray
    probability: np.ndarray
    as_context: np.ndarray


class Trie:
    """A trie read in place from an Arrow IPC file buffer."""

    def __init__(
        self, buffer: pa.Buffer, vocab: SharedVocabulary, estimator: Estimator
    ):
        batch = pa.ipc.open_file(buffer).get_batch(0)
        self._shared, self._estimator = vocab, estimator
        self._levels = [
            _TrieLevel(
                *(
                    np.frombuffer(batch[name][i].as_buffer(), np.uint8)
                    for name in _TrieLevel._fields
                )
            )
            for i in range(len(batch))
        ]
        self._codes = pd.Index(np.cumsum(decode_varints(self._levels[0].words)))
        self._counts = EliasFano(self._levels[0].pointers)
        self._children = [
            (EliasFano(level.pointers), EliasFano(level.words))
            for level in self._levels[1:]
        ]

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's last-word count and its contribution to the text's log10 probability, in units of
        :data:`QUANTIZATION_STEP`. N-grams are rows of word codes in reverse order.
        """
        words = self._codes.get_indexer(ngrams.ravel()).reshape(ngrams.shape)
        counts, ngram_probs, context_probs = np.zeros((3, len(ngrams)), np.int64)
        missing = np.flatnonzero(words[:, 0] < 0)
        counts[missing] = self._shared.counts(ngrams[missing, 0], counts[missing])
        masses = self._estimator.word_masses(
            counts[missing], ngrams[missing, 0] == self._shared.end_code
        )
        ngram_probs[missing], context_probs[missing] = map(
            self._estimator.quantise, masses
        )

        rows = np.flatnonzero(words[:, 0] >= 0)
        nodes = words[rows, 0]
        counts[rows] = self._counts[nodes + 1] - self._counts[nodes]
        for depth, (level, (pointers, children)) in enumerate(
            zip(self._levels, self._children), 1
        ):
            ngram_probs[rows] = level.probability.view(np.uint16)[nodes]
            context_probs[rows] = level.as_context.view(np.uint16)[nodes]
            start = pointers[nodes]
            end = pointers[nodes + 1]
            word = words[rows, depth]
            search_keys = children[start] + word + 1
            idx = np.minimum(children.successor(search_keys), end)
            matched = np.flatnonzero((word >= 0) & (children[idx] == search_keys))
            rows, nodes = rows[matched], idx[matched] - 1
        ngram_probs[rows] = self._levels[-1].probability.view(np.uint16)[nodes]
        return counts, context_probs - ngram_probs
