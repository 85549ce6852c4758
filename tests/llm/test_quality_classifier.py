"""Tests for the compression-based quality classifier on held-out documents and edge cases."""

import numpy as np
import pytest

from tests.helpers import (
    create_df,
    collect_rows,
    sample_dir,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import documents, in_order, edge_case_rows, generate_prose
from trackflow.llm.quality_classifier import (
    CompressionClassifier,
    calibrate,
    fit_quality_classifier,
)
from trackflow.llm.queries import classify_quality

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text(seed: int, num_words: int = 150) -> str:
    """Generate synthetic prose, deliberately corrupted when ``seed`` is a multiple of three."""
    text = generate_prose(seed, num_words)
    return (
        text
        if seed % 3
        else text.upper().replace(" ", "!! ") if seed % 2 else text.replace(" ", "### ")
    )


ROWS = [(doc_id, generate_text(doc_id), "a") for doc_id in range(300)]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)]
    invalid_labels = [
        (None, 1),
        (250, None),
        (251, 7),
        (252, 0),
        (252, 1),
        (900, 1),
        (901, 0),
        (12345, 1),
    ]
    return fit_quality_classifier(
        documents(spark, ROWS + edge_case_rows()),
        create_df(spark, labels * 2 + invalid_labels, LABELS_SCHEMA),
    )


def test_filters_unseen_documents_and_preserves_good_rows(spark, classifier):
    unseen_rows = [
        *ROWS[200:],
        (None, generate_text(1), None),
        ROWS[200],
        (1, None, "a"),
        (2, "", "a"),
    ]
    expected_rows = [
        row
        for row in unseen_rows
        if row[1] and "!!" not in row[1] and "###" not in row[1]
    ]
    assert collect_sorted_tuples(
        classifier.keep_good(documents(spark, unseen_rows))
    ) == collect_sorted_tuples(documents(spark, expected_rows))


def test_scores_long_text_without_truncation(spark, classifier):
    rows = [
        (1, generate_text(1, 20_000)),
        (2, generate_text(1, 2000) + generate_text(3, 18_000)),
    ]
    (_, clean_score), (_, corrupted_tail_score) = collect_sorted_tuples(
        classifier.score(documents(spark, rows)), "doc_id", "score"
    )
    assert corrupted_tail_score < 0.3 and clean_score > 0.7


def test_edge_case_scores_are_unchanged_after_save_and_load(
    spark, classifier, tmp_path
):
    docs_df = documents(spark, edge_case_rows())
    scores = collect_sorted_tuples(classifier.score(docs_df), "doc_id", "score")
    assert [row[:1] for row in scores] == in_order(row[:1] for row in edge_case_rows())
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[900] == dict(scores)[901] == 0
    )
    classifier.save(spark, f"{tmp_path}/classifier.json")
    loaded_model = CompressionClassifier.load(spark, f"{tmp_path}/classifier.json")
    assert (
        collect_sorted_tuples(loaded_model.score(docs_df), "doc_id", "score") == scores
    )
    assert loaded_model.score(documents(spark, [])).count() == 0


def test_falls_back_to_class_prior_with_fewer_than_two_classes(spark):
    docs_df = documents(spark, ROWS[:40])
    unlabelled_model = fit_quality_classifier(
        docs_df, create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_tuples(
        unlabelled_model.score(docs_df).select("score").distinct()
    ) == [(pytest.approx(0.75),)]
    positive_only_model = fit_quality_classifier(
        docs_df, create_df(spark, [(n, 1) for n in range(40)], LABELS_SCHEMA)
    )
    [(score,)] = collect_sorted_tuples(
        positive_only_model.score(docs_df).select("score").distinct()
    )
    assert score > 0.9


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2)) * [0.05, 1] + [0, -1]
    is_good = rng.random(20_000) < 1 / (1 + np.exp(-(1 + features @ [40, 0.5])))
    assert calibrate(features, is_good) == pytest.approx((1, 40, 0.5), rel=0.1)


def test_held_out_recall_on_sample_tables(spark):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_dir("sf0.1"), "labels")
    }
    scored_rows = collect_rows(
        classify_quality(spark, sample_dir("sf0.1")).filter("held_out")
    )
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [
                    row["predicted"] == quality
                    for row in scored_rows
                    if labels.get(row["doc_id"]) == quality
                ]
            )
            >= min_recall
        )
