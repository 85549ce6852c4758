"""Test sampled segmentations against exhaustive enumeration and round-trip them through both decoders."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import col, lit

from tests.helpers import create_df, collect_rows, collect_sorted_tuples
from tests.llm.corpora import documents, in_order, edge_case_rows, generate_prose
from trackflow.llm.lattice import DEFAULT_MODEL, PieceVocabulary
from trackflow.llm.segmentation import decode, sample_segmentations


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def enumerate_segmentations(
    text: str, processor, vocabulary: PieceVocabulary, alpha: float
) -> dict[tuple, float]:
    def segment_suffix(suffix: str) -> list[tuple]:
        prefixes = [
            (end, processor.piece_to_id(suffix[:end]))
            for end in range(1, len(suffix) + 1)
        ]
        known_prefixes = [
            (end, piece_id)
            for end, piece_id in prefixes
            if piece_id != processor.unk_id()
        ]
        return (
            [
                (piece_id, *tail)
                for end, piece_id in known_prefixes
                for tail in segment_suffix(suffix[end:])
            ]
            if suffix
            else [()]
        )

    segmentations = segment_suffix(f" {text}".replace(" ", "▁"))
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def group_by_document(samples_df) -> dict[int, list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(collect_rows(samples_df), key=lambda row: row["sample"]):
        grouped[row["doc_id"]].append({**row, "token_ids": tuple(row["token_ids"])})
    return grouped


def test_sample_size_above_population_returns_each_segmentation_once(
    spark, processor, vocabulary
):
    texts = ["the cat", "a  b.", "7", "naïve"]
    samples_by_doc = group_by_document(
        sample_segmentations(
            documents(spark, enumerate(texts)), vocabulary, 500, alpha=0.5
        )
    )
    for doc_id, text in enumerate(texts):
        expected = enumerate_segmentations(text, processor, vocabulary, 0.5)
        assert len(samples_by_doc[doc_id]) == len(expected)
        assert {
            row["token_ids"]: math.exp(row["log_probability"])
            for row in samples_by_doc[doc_id]
        } == pytest.approx(expected)
        assert all(row["log_inclusion"] == 0 for row in samples_by_doc[doc_id])
        scores = [row["perturbed_score"] for row in samples_by_doc[doc_id]]
        assert scores == sorted(scores, reverse=True)


def test_samples_without_replacement_with_unbiased_weights(
    spark, processor, vocabulary
):
    text, num_docs = "to be", 20_000
    probabilities = enumerate_segmentations(text, processor, vocabulary, 0.1)
    df = spark.range(num_docs).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    sample_groups = group_by_document(
        sample_segmentations(df, vocabulary, 3, alpha=0.1)
    ).values()
    pair_counts = Counter(
        (samples[0]["token_ids"], samples[1]["token_ids"]) for samples in sample_groups
    )
    for first, p in probabilities.items():
        for second, q in probabilities.items():
            expected = 0 if first == second else num_docs * p * q / (1 - p)
            assert abs(pair_counts[first, second] - expected) <= 4.5 * math.sqrt(
                expected
            ) + 2 * (first != second)
    estimates = Counter()
    for row in (row for samples in sample_groups for row in samples):
        estimates[row["token_ids"]] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / num_docs
        )
    assert estimates == pytest.approx(probabilities, abs=0.01)


def test_edge_case_samples_are_distinct_and_round_trip(spark, processor, vocabulary):
    rows = [(doc_id, row[1]) for doc_id, row in enumerate(edge_case_rows())] + [
        (50, "  <s> 𐍈漢字  "),
        (51, "la" * 4000),
    ]
    samples_df = sample_segmentations(documents(spark, rows), vocabulary)
    samples_by_doc = group_by_document(
        samples_df.withColumn("decoded", decode(col("token_ids"), vocabulary))
    )
    for doc_id, text in rows:
        assert len({row["token_ids"] for row in samples_by_doc[doc_id]}) == len(
            samples_by_doc[doc_id]
        )
        assert len(samples_by_doc[doc_id]) == (
            1 if not text else 2 if text.isspace() else 3
        )
        for row in samples_by_doc[doc_id]:
            assert row["round_trip"] and row["decoded"] == processor.decode(
                list(row["token_ids"])
            ) == (text or "")
            assert row["log_probability"] <= 0 and -math.inf < row["log_inclusion"] <= 0


def test_sampling_is_deterministic_per_row_key(spark, vocabulary):
    rows = [
        *edge_case_rows()[5:],
        *((doc_id, generate_prose(1, 60)) for doc_id in range(5)),
    ]
    baseline = collect_sorted_tuples(
        sample_segmentations(documents(spark, rows, partitions=7), vocabulary)
    )
    extended_df = documents(
        spark,
        [(77, generate_prose(n, 30)) for n in range(50)] + rows[::-1],
        partitions=1,
    )
    assert (
        in_order(
            row
            for row in collect_sorted_tuples(
                sample_segmentations(extended_df, vocabulary)
            )
            if row[0] != 77
        )
        == baseline
    )
    assert (
        len(baseline) == 3 * len(rows)
        and len({tuple(row[2]) for row in baseline if row[0] in range(5)}) == 15
    )
    assert (
        collect_sorted_tuples(
            sample_segmentations(documents(spark, rows), vocabulary, seed=1)
        )
        != baseline
    )


def test_decode_handles_valid_and_invalid_token_ids(spark, processor, vocabulary):
    text = "Grüße,  𐍈\nworld"
    encoded_ids = processor.encode(text, add_bos=True, add_eos=True)
    incomplete_utf8_ids = [vocabulary.byte_ids[200]]
    id_sequences = [encoded_ids, None, [], [None, -1, 10**6], incomplete_utf8_ids]
    df = create_df(spark, enumerate(id_sequences), "number int, ids array<int>")
    decoded = collect_sorted_tuples(df.select("number", decode(col("ids"), vocabulary)))
    assert [value for _, value in decoded] == [text, None, "", "⁇  ⁇  ⁇ ", "�"]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert sample_segmentations(documents(spark, []), vocabulary).count() == 0
    assert collect_sorted_tuples(
        sample_segmentations(documents(spark, [(1, None)]), vocabulary), "token_ids"
    ) == [([],)]
