"""Test column expressions on hand-picked values."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, count_if, lit, size, transform_values

from tests.helpers import at, create_df, collect_rows
from trackflow.functions import json_text, numeric, sampling, text, time, vectors


def assert_expression_results(spark, expression, input_type, cases):
    """Check an expression against ``(input, expected)`` cases, with the inputs in column ``x``."""
    result_df = create_df(
        spark, [(value,) for value, _ in cases], f"x {input_type}"
    ).select(expression.alias("result"))
    assert [row["result"] for row in collect_rows(result_df)] == [
        expected for _, expected in cases
    ]


def test_parse_entries_trims_deduplicates_and_preserves_order(spark):
    cases = [
        ("rock, pop", ["rock", "pop"]),
        ("", []),
        (None, []),
        ("123", ["123"]),
        (" ,\u00a0,\u3000", []),
        ("\tb\u00a0,a,,b,\u2003A ,hard  rock\n", ["b", "a", "A", "hard  rock"]),
        ("\u200bzero width", ["\u200bzero width"]),
    ]
    assert_expression_results(spark, text.parse_entries("x"), "string", cases)
    assert_expression_results(
        spark,
        text.has_entries("x"),
        "string",
        [(value, bool(entries)) for value, entries in cases],
    )


def test_long_strings_are_not_truncated(spark):
    long_text = (
        "a" * 300_000 + " " * 300_000 + ", " + ", ".join(f"w{n}" for n in range(20_000))
    )
    assert_expression_results(
        spark, size(text.parse_entries("x")), "string", [(long_text, 20_001)]
    )
    assert_expression_results(
        spark, size(text.tokens("x")), "string", [(long_text, 20_001)]
    )


def test_tokens_keep_accents_and_end_at_combining_marks(spark):
    cases = [
        ("Été a B2 x_y, ЁЛКА-アイ", ["été", "b2", "x_y", "ёлка", "アイ"]),
        ("cafe\u0301s", ["cafe"]),
        (None, []),
    ]
    assert_expression_results(spark, text.tokens("x"), "string", cases)


def test_identity_key_distinguishes_long_strings(spark):
    df = create_df(
        spark,
        [("x" * 999 + "a",), ("x" * 999 + "b",), ("x" * 999 + "b",), ("",)],
        "x string",
    )
    keys = [row[0] for row in df.select(text.identity_key("x")).collect()]
    assert len(set(map(bytes, keys))) == 3
    assert max(map(len, keys)) == 32


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = [
        ("12", 12.0),
        (" -3.5 ", -3.5),
        ("1.20e+05", 120000.0),
        (".5", 0.5),
        ("+5.", 5.0),
    ]
    invalid_inputs = [
        "",
        "1,234",
        "12k",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "\t7",
        "١٢",
        None,
    ]
    assert_expression_results(
        spark,
        numeric.parse_number("x"),
        "string",
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_non_finite_values_become_zero(spark):
    cases = [(1.5, 1.5), (None, 0.0), (math.nan, 0.0), (-math.inf, 0.0)]
    assert_expression_results(spark, numeric.finite_or_zero("x"), "double", cases)


def test_cut_uses_right_closed_bins(spark):
    category = numeric.cut("x", [0, 10, 50, math.inf], ["low", "medium", "high"])
    assert_expression_results(
        spark,
        category,
        "int",
        [
            (0, None),
            (10, "low"),
            (11, "medium"),
            (50, "medium"),
            (51, "high"),
            (None, None),
        ],
    )


def test_equal_width_bin_clamps_out_of_range_values(spark):
    bin_index = numeric.equal_width_bin(col("x"), lit(0.0), lit(20.0), 10)
    assert_expression_results(
        spark,
        bin_index,
        "double",
        [(-1e300, 0), (1.9, 0), (2.0, 1), (20.0, 9), (1e300, 9)],
    )


def test_days_and_windows_are_in_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC)
    day_cases = [
        (at(8, -0.000001), date(2025, 3, 7)),
        (at(8), date(2025, 3, 8)),
        (before_epoch, date(1969, 12, 31)),
    ]
    assert_expression_results(spark, time.utc_day("x"), "timestamp", day_cases)
    assert_expression_results(
        spark,
        time.window_start("x", 300),
        "timestamp",
        [(at(8, 599.9), at(8, 300)), (at(8, 600), at(8, 600))],
    )


def test_is_json_object_accepts_only_single_valid_object(spark):
    # These invalid inputs are synthetic test data.
    invalid_inputs = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"b":2}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
        '{"a":"\t"}',
    ]
    invalid_inputs += ['{"a":', "[]", '[{"a":1}]', "null", "5", "", None]
    cases = [("{}", True), (' {"a":[1,{"b":null}]}\n', True)] + [
        (value, False) for value in invalid_inputs
    ]
    assert_expression_results(spark, json_text.is_json_object("x"), "string", cases)


def test_json_members_are_typed_and_duplicate_keys_use_last_value(spark):
    value_types = transform_values(
        json_text.members("x"), lambda _, value: json_text.value_kind(value)
    )
    cases = [
        ('{"a":1,"b":"2","c":null}', [("a", "NUMBER"), ("b", "STRING")]),
        ('{"d":[],"e":1.5e3}', [("d", "OTHER"), ("e", "NUMBER")]),
        ('{"a":1,"a":"x"}', [("a", "STRING")]),
        ('{"a":1,"a":null}', []),
        ("[1]", None),
    ]
    assert_expression_results(spark, value_types, "string", cases)


def test_samples_approximate_fraction_and_are_independent(spark):
    in_first_sample, in_second_sample = (
        sampling.is_sampled("id", 0.1, salt) for salt in ("one", "other")
    )
    boundary_predicates = sampling.is_sampled("id", 0, "one"), sampling.is_sampled(
        "id", 1, "one"
    )
    counts = (
        spark.range(100_000)
        .agg(
            *map(
                count_if,
                (
                    in_first_sample,
                    in_first_sample & in_second_sample,
                    *boundary_predicates,
                ),
            )
        )
        .first()
    )
    assert list(counts) == [
        pytest.approx(10_000, abs=400),
        pytest.approx(1_000, abs=130),
        0,
        100_000,
    ]


def test_cosine_similarity_for_parallel_orthogonal_opposite_and_zero_vectors(spark):
    cases = [
        ([6.0, 8.0], 1.0),
        ([-4.0, 3.0], 0.0),
        ([-3.0, -4.0], -1.0),
        ([0.0, 0.0], 0.0),
    ]
    assert_expression_results(
        spark, vectors.cosine("x", lit([3.0, 4.0])), "array<float>", cases
    )
