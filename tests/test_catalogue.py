"""Test ingestion, cleaning, features and validation against hand-computed results, and check job outputs."""

import json
import math

import numpy as np
import pytest

from tests.helpers import at, create_df, collect_rows, collect_sorted_tuples
from trackflow.operators.entries import build_label_matrix, add_one_hot_columns
from trackflow.operators.features import (
    CatalogueStatistics,
    TagFlags,
    build_track_features,
)
from trackflow.plans import profiling
from trackflow.sources.datasets import open_dataset, write_dataset
from trackflow.sources.schemas import CLEAN_CATALOGUE_SCHEMA, TABLE_SCHEMAS
from trackflow.sources.tables import load_table, get_table_path

THREE_TRACKS = [
    (1, "One", "Ann", 100.0, "folk, pop", "Three, Two"),
    (2, "Two", "Bo", 200.0, "dub, ska", "One, Three"),
    (3, "Three", "Ann", 300.0, "folk, soul", "Elsewhere, One"),
]


def page(fetch_id, *tracks, page_number=1):
    track_records = [
        {"name": name, "playcount": playcount, "artist": {"name": "Ann"}}
        for name, playcount in tracks
    ]
    return (
        fetch_id,
        page_number,
        at(1, fetch_id),
        200,
        json.dumps({"tracks": {"track": track_records}}),
    )


def export_csv(spark, data_dir, table_name, output_dir):
    write_dataset(
        load_table(spark, data_dir, table_name), f"{output_dir}/{table_name}.csv"
    )
    return f"{output_dir}/{table_name}.csv"


def test_track_features_match_expected_values(spark):
    log_plays_1, log_plays_2, log_plays_3 = (math.log1p(row[3]) for row in THREE_TRACKS)
    features = collect_rows(
        build_track_features(
            create_df(spark, THREE_TRACKS, CLEAN_CATALOGUE_SCHEMA)
        ).filter("track_id = 3")
    )[0]
    assert (
        features["num_tags"],
        features["tag_count_category"],
        features["artist_track_count"],
    ) == (2, "low", 2)
    assert features["artist_avg_playcount"] == pytest.approx(
        (log_plays_1 + log_plays_3) / 2
    )
    assert features["artist_target_encoded"] == pytest.approx(
        (log_plays_1 + log_plays_3 + (log_plays_1 + log_plays_2 + log_plays_3) / 3) / 3
    )
    assert features["avg_tag_popularity"] == pytest.approx(
        ((log_plays_1 + log_plays_3) / 2 + log_plays_3) / 2
    )
    assert features["num_tags_x_avg_similar"] == pytest.approx(
        2 * (0 + log_plays_1) / 2
    )
    assert features["tag_popularity_score"] == pytest.approx(2 / 5)


def test_tag_popularity_with_first_tag_only(spark):
    features_df = build_track_features(
        create_df(spark, THREE_TRACKS, CLEAN_CATALOGUE_SCHEMA), first_tag_only=True
    )
    popularity = [
        value
        for _, value in collect_sorted_tuples(
            features_df, "track_id", "avg_tag_popularity"
        )
    ]
    assert popularity == pytest.approx([5.161115, 5.303305, 5.161115])


def test_statistics_aggregate_artists_tags_and_titles_separately_on_edge_cases(spark):
    schema = "track_id bigint, name string, artist string, log_playcount double, tag_list array<string>"
    duplicate_row = (1, "same", "same", 1.0, ["same", "late"])
    rows = [
        duplicate_row,
        duplicate_row,
        (2, "same", None, 4.0, None),
        (3, None, "same", 8.0, []),
        (4, "", "", 6.0, ["", None]),
    ]
    statistics = CatalogueStatistics.fit(
        create_df(spark, rows, schema), first_tag_only=True
    )
    assert collect_sorted_tuples(statistics.artists.table) == [
        (None, 4.0, 1, 1),
        ("", 6.0, 1, 1),
        ("same", 10.0, 3, 2),
    ]
    assert collect_sorted_tuples(statistics.tags.table) == [
        ("", 6.0, 1),
        ("late", None, 2),
        ("same", 1.0, 2),
    ]
    assert collect_sorted_tuples(statistics.titles.table) == [
        (None, 8.0),
        ("", 6.0),
        ("same", 4.0),
    ]
    assert statistics.artists.totals == {"overall_mean": 4.0}


def test_tag_flags_are_merged_dropped_and_matched_literally(spark):
    flags = (
        TagFlags.of(["a.b", "fave", "Faves", "junk"])
        .merge(["fave", "Faves", "absent"], "liked")
        .without(["junk"])
    )
    df = create_df(
        spark,
        enumerate(["axb, junk", "a.b, my fave, Faves", None]),
        "id int, tags string",
    )
    flagged_df = df.select("id", flags.raised("tags").alias("flags")).withColumn(
        "score", flags.score("flags")
    )
    assert collect_sorted_tuples(flagged_df) == [
        (0, [], 0.0),
        (1, ["a.b", "liked"], 1.0),
        (2, [], 0.0),
    ]


def test_encodes_lists_as_one_hot_columns_or_label_matrix(spark):
    df = create_df(spark, [(1, "A, B"), (2, "B,C"), (3, None)], "id int, items string")
    one_hot_df = add_one_hot_columns(df, "items", ["C", "A", "B"]).drop("items")
    assert (one_hot_df.columns, collect_sorted_tuples(one_hot_df)) == (
        ["id", "A", "B", "C"],
        [(1, 1, 1, 0), (2, 0, 1, 1), (3, 0, 0, 0)],
    )
    label_matrix_df, _ = build_label_matrix(df, "id", "items", trim=True)
    assert collect_sorted_tuples(label_matrix_df) == [
        (1, "A", 0),
        (1, "B", 1),
        (2, "B", 1),
        (2, "C", 2),
    ]


def test_list_summary_is_written_in_rank_order(spark, awkward_dir, tmp_path):
    profiling.run_list_summary(
        spark, get_table_path(awkward_dir, "raw_tracks"), f"{tmp_path}/summary.csv"
    )
    part_files = sorted((tmp_path / "summary.csv").glob("part-*"))
    ranks = [
        int(row.place)
        for part_file in part_files
        for row in open_dataset(spark, str(part_file)).collect()
    ]
    assert ranks == list(range(1, len(ranks) + 1))


def test_outlier_report_includes_count_and_five_examples(spark, awkward_dir):
    outliers_df, summary = profiling.run_outlier_report(
        spark, get_table_path(awkward_dir, "raw_tracks")
    )
    assert summary["outliers"] == outliers_df.count() > len(summary["examples"]) == 5
