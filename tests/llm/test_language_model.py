"""Tests for the succinct encodings, and for the sharded n-gram trie against a count-based reference model."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.helpers import collect_rows, sample_dir, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    in_order,
    lower_ascii,
    edge_case_rows,
    generate_prose,
    split_words,
)
from trackflow.llm.language_model import NgramModel, fit_ngram_model
from trackflow.llm.ngram_trie import QUANTIZATION_STEP, Smoothing
from trackflow.llm.queries import score_with_language_model
from trackflow.llm.succinct import (
    EliasFano,
    decode_varints,
    encode_elias_fano,
    encode_varints,
)

TRAINING_ROWS = [
    *edge_case_rows(),
    *((i, f"Of the {generate_prose(i, i)} of THE") for i in range(60)),
]
SCORING_ROWS = [
    *TRAINING_ROWS[:20],
    (100, generate_prose(100, 300)),
    (101, "never seen words of the"),
    (102, "the of the"),
]

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


class ReferenceNgramModel:
    """Reference n-gram model that computes each conditional probability directly from raw counts."""

    def __init__(self, texts: list[str | None], smoothing: Smoothing):
        self.smoothing = smoothing
        self.counts = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[start:] for start in range(len(ngram)))
            self.contexts.update(ngram[start:-1] for start in range(len(ngram)))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text: str | None) -> list[tuple]:
        order = self.smoothing.order
        padded = (
            ["<a start>"] * (order - 1) + split_words(lower_ascii(text)) + ["<an end>"]
        )
        return [
            tuple(padded[start : start + order])
            for start in range(len(padded) - order + 1)
        ]

    def unigram(self, word: str) -> float:
        return (self.counts[word,] + 0.5) / (
            self.contexts[()] + 0.5 * (len(self.words) + 1)
        )

    def probability(self, ngram: tuple) -> float:
        prob = self.unigram(ngram[-1])
        prior_weight = self.smoothing.prior
        for start in reversed(range(len(ngram) - 1)):
            total = self.contexts[ngram[start:-1]] + prior_weight
            prob = (self.counts[ngram[start:]] + prior_weight * prob) / total
            prior_weight = self.smoothing.discount * total
        return prob

    def figures(self, text: str | None) -> np.ndarray:
        ngrams = self.grams(text)
        num_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(math.log10(self.unigram(ngram[-1])) for ngram in ngrams)
        return np.array(
            [
                len(ngrams),
                num_known,
                base_score,
                sum(math.log10(self.probability(ngram)) for ngram in ngrams),
            ]
        )


@deterministic_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    assert (
        decode_varints(encode_varints(np.array(values, np.int64))[0]).tolist() == values
    )


@deterministic_settings
@given(
    st.lists(st.integers(0, 30) | st.integers(0, 2**50), min_size=1),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_access_and_successors(values, probes):
    values = np.sort(values)
    sequence = EliasFano(np.frombuffer(encode_elias_fano(values), np.uint8))
    probes = np.concatenate(
        [np.array(probes, np.int64), values, values + 1, np.arange(32)]
    )
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert (
        sequence.successor(probes).tolist() == np.searchsorted(values, probes).tolist()
    )


def test_elias_fano_overhead_is_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**16))
    assert 8 * len(encode_elias_fano(values)) / len(values) < 8 + 2.01


def test_conditional_probabilities_sum_to_one():
    model = ReferenceNgramModel(
        [row[1] for row in TRAINING_ROWS[12:]], Smoothing(prior=5)
    )
    for context in (
        ("of", "the"),
        ("<a start>", "<a start>"),
        ("unseen", "the"),
        ("the", "unseen"),
    ):
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "frequent_words"), [(2, 10**6), (3, 20), (4, 0)])
def test_scores_match_reference_model(spark, tmp_path, order, frequent_words):
    smoothing = Smoothing(order, prior=5)
    fit_ngram_model(
        documents(spark, TRAINING_ROWS),
        f"{tmp_path}/model",
        smoothing,
        frequent_words,
        shard_tokens=5000,
    )
    actual = collect_sorted_tuples(
        NgramModel.load(spark, f"{tmp_path}/model").score(
            documents(spark, SCORING_ROWS)
        )
    )
    reference_model = ReferenceNgramModel([row[1] for row in TRAINING_ROWS], smoothing)
    expected = in_order(
        (row[0], *reference_model.figures(row[1])) for row in SCORING_ROWS
    )
    for (doc_id, num_tokens, num_known, base_score, score), (
        expected_id,
        *expected_metrics,
    ) in zip(actual, expected, strict=True):
        assert doc_id == expected_id
        assert [num_tokens, num_known, base_score] == pytest.approx(
            expected_metrics[:3], rel=1e-9
        )
        assert score == pytest.approx(
            expected_metrics[3], abs=num_tokens * QUANTIZATION_STEP
        )


def test_duplicate_and_null_id_rows_are_scored_independently(
    spark, tmp_path, either_size
):
    model = fit_ngram_model(documents(spark, [(1, "a b a")]), f"{tmp_path}/model")
    short_metrics, long_metrics = (
        row[1:]
        for row in collect_sorted_tuples(
            model.score(documents(spark, [(1, "a"), (2, "a b c")]))
        )
    )
    rows = [(None, "a"), (None, "a b c"), (0, "a b c"), *[(7, "a")] * 50, (7, "a b c")]
    expected = [
        (doc_id, *(short_metrics if text == "a" else long_metrics))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(model.score(documents(spark, rows))) == in_order(
        expected
    )


def test_scores_are_independent_of_sharding_and_broadcast_size(spark, tmp_path):
    default_model = fit_ngram_model(
        documents(spark, TRAINING_ROWS, partitions=1), f"{tmp_path}/few"
    )
    small_shard_model = fit_ngram_model(
        documents(spark, TRAINING_ROWS),
        f"{tmp_path}/many",
        frequent_words=7,
        shard_tokens=3000,
    )
    assert (
        small_shard_model.shards > default_model.shards
        and len(small_shard_model.frequent.value) <= 7
    )
    assert collect_sorted_tuples(
        default_model.score(documents(spark, SCORING_ROWS))
    ) == collect_sorted_tuples(
        small_shard_model.score(documents(spark, SCORING_ROWS, 5))
    )


def test_empty_input_existing_directory_and_missing_shard(spark, tmp_path):
    model = fit_ngram_model(documents(spark, []), f"{tmp_path}/model")
    assert collect_sorted_tuples(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).count() == 0
    with pytest.raises(FileExistsError):
        fit_ngram_model(documents(spark, []), f"{tmp_path}/model")
    missing_shard_model = NgramModel(
        f"{tmp_path}/nowhere", model.estimator, model.shards, model.frequent
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        missing_shard_model.score(documents(spark, [(1, "a b")])).collect()


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored_rows = collect_rows(
        score_with_language_model(spark, sample_dir("sf0.01")).filter("held_out")
    )
    assert sum(row["score"] for row in scored_rows) > sum(
        row["base_score"] for row in scored_rows
    )
