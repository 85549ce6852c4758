"""Tests for scores and summary statistics on small synthetic datasets with hand-computed results."""

import json
import math

import pytest

from tests.helpers import append_rows, at, collect_sorted_tuples
from trackflow.plans import profiling


def make_response(*titles, score=0.5):
    return {"similar_tracks": [{"name": title, "score": score} for title in titles]}


@pytest.fixture(scope="module")
def scores_dir(spark, tmp_path_factory):
    """Track 1 has relevant labels at ranks 1, 3 and 6, with a tie for ranks 2 and 3; track 2 has none."""
    first_track_scores = [
        ("a", True, 0.9),
        ("b", False, 0.6),
        ("c", True, 0.6),
        ("d", False, 0.5),
        ("e", False, 0.2),
    ]
    rows = [
        (1, "m", *label_score)
        for label_score in [
            *first_track_scores,
            ("f", True, 0.1),
            ("g", True, math.nan),
            first_track_scores[0],
        ]
    ]
    data_dir = tmp_path_factory.mktemp("scores")
    append_rows(data_dir, "label_scores", [*rows, (2, "m", "a", False, 0.8)])
    return str(data_dir)


def test_box_stats_exclude_outlier_from_whiskers(spark, tmp_path):
    playcounts = ["1", "2", "3", "4", "5", "100", "12k"]
    append_rows(
        tmp_path,
        "raw_tracks",
        [
            (n, "T", "Ann", None, count, "pop", " ,")
            for n, count in enumerate(playcounts)
        ],
    )
    expected_stats = 6, 1.0, 2.25, 3.5, 4.75, 5.0, 1
    box_stats = collect_sorted_tuples(
        profiling.playcount_box_stats(spark, str(tmp_path))
    )
    assert box_stats == [
        ("has_similar_tracks", 0, *expected_stats),
        ("has_tags", 1, *expected_stats),
    ]


def test_correlations_use_pairwise_complete_rows(spark, tmp_path):
    tracks = [("1", "a"), ("2", "a,b,c"), ("3", "a,b"), ("n/a", "a,b,c,d")]
    append_rows(
        tmp_path,
        "raw_tracks",
        [(n, "T", "Ann", None, *track, "x") for n, track in enumerate(tracks)],
    )
    correlations = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            profiling.feature_correlations(spark, str(tmp_path))
        )
    }
    assert correlations["num_tags", "playcount"] == pytest.approx((3, 0.5))
    assert (
        correlations["num_similar_tracks", "num_tags"] == (4, None)
        and len(correlations) == 21
    )
