"""Exact quantiles, moments and histograms.

All are computed from value counts: rows of group columns, a ``number`` and its frequency ``n``. Pre-aggregating
avoids skew: even a value shared by a third of all rows is shuffled once per task and sorted once.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sqrt, try_divide, when

from trackflow.functions import ColumnOrName, as_column
from trackflow.functions.numeric import equal_width_bin
from trackflow.operators.lookup import Lookup
from trackflow.operators.ordering import add_running_sums

QUARTILES = {"q1": Fraction(1, 4), "q2": Fraction(1, 2), "q3": Fraction(3, 4)}
IQR_MULTIPLIER = 1.5
HISTOGRAM_BINS = 10
# Quantile edges closer together than this are merged.
MIN_BIN_WIDTH = 1e-8


def count_numeric_values(
    df: DataFrame, value_col: ColumnOrName, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Count the occurrences of each non-null numeric value per group."""
    values = df.select(*group_cols, as_column(value_col).cast("double").alias("number"))
    return (
        values.groupBy(*values.columns)
        .agg(count("number").alias("n"))
        .filter(col("n") > 0)
    )


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for several numeric columns in one pass, grouped by ``feature``."""
    return count_numeric_values(
        df.unpivot([], list(columns), "feature", "value"), "value", ["feature"]
    )


def _quantile(probability: Fraction) -> Column:
    """Aggregate cumulative counts into the linearly interpolated value at position probability * (n - 1).

    The position uses integer arithmetic, so a quantile that falls on a value returns exactly that value.
    """

    def position_divmod(total_expr: str) -> tuple[str, str]:
        scaled = f"(({total_expr} - 1) * {probability.numerator})"
        return (
            f"{scaled} div {probability.denominator}",
            f"{scaled} % {probability.denominator}",
        )

    quotient, remainder = position_divmod("n_total")
    lower = f"min(if(n_so_far > {quotient}, number, null))"
    upper = f"min(if(n_so_far > {quotient} + least({remainder}, 1), number, null))"
    return expr(
        f"{lower} + ({upper} - {lower}) * (({position_divmod('max(n_total)')[1]}) / {probability.denominator})"
    )


def compute_quantiles(
    counts: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row per group with its count ``n``, ``mean_value`` and the named exact quantiles."""
    cumulative_counts = add_running_sums(
        counts.select(*group_cols, "number", "n"), group_cols, ["number"], ["n"]
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        (F.sum(col("number") * col("n")) / F.sum("n")).alias("mean_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def compute_column_quantiles(
    df: DataFrame, value_col: ColumnOrName, probabilities: Sequence[Fraction]
) -> list[float]:
    """Return the exact quantiles of one column as a list, which is empty if the column has no numeric values."""
    counts = count_numeric_values(df, value_col, [lit("all").alias("feature")])
    named_probabilities = {
        f"quantile_{index}": probability
        for index, probability in enumerate(probabilities)
    }
    rows = (
        compute_quantiles(counts, ["feature"], named_probabilities)
        .select(*named_probabilities)
        .collect()
    )
    return list(rows[0]) if rows else []


def compute_quantile_edges(
    df: DataFrame, value_col: ColumnOrName, num_bins: int
) -> list[float]:
    """Return the inner edges of ``num_bins`` equal-frequency bins, dropping duplicates caused by repeated values."""
    edges = compute_column_quantiles(
        df, value_col, [Fraction(index, num_bins) for index in range(num_bins + 1)]
    )
    distinct_edges = [
        edge
        for previous, edge in zip(edges, edges[1:])
        if edge - previous > MIN_BIN_WIDTH
    ]
    return distinct_edges[:-1]


def describe(
    counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, Fraction],
    sample: bool,
) -> DataFrame:
    """Extend :func:`compute_quantiles` with min, max, the sample or population ``std_value``, and ``bin_counts``.

    ``counts`` is read twice: summing squared deviations from the known mean is numerically stable when the
    values are large and close together.
    """
    summary = compute_quantiles(
        counts,
        group_cols,
        {"min_value": Fraction(0), **probabilities, "max_value": Fraction(1)},
    ).drop("n")
    low, high = col("min_value"), col("max_value")
    joined = Lookup(summary, group_cols).attach(
        counts.select(*group_cols, "number", "n"), "inner"
    )
    sum_of_squares = when(
        low < high, F.sum(col("n") * F.pow(col("number") - col("mean_value"), 2))
    ).otherwise(0.0)
    return (
        joined.withColumn(
            "bin", equal_width_bin(col("number"), low, high, HISTOGRAM_BINS)
        )
        .groupBy(*summary.columns)
        .agg(
            F.sum("n").alias("n"),
            sqrt(try_divide(sum_of_squares, F.sum("n") - int(sample))).alias(
                "std_value"
            ),
            _counts_per_bin(HISTOGRAM_BINS),
        )
    )


def _counts_per_bin(num_bins: int) -> Column:
    return expr(
        f"array({', '.join(f'sum(if(bin = {index}, n, 0))' for index in range(num_bins))})"
    ).alias("bin_counts")


def iqr_bounds(q1, q3, multiplier: float = IQR_MULTIPLIER):
    """Return the lower and upper outlier bounds for quartiles given as columns or numbers."""
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def compute_value_ranges(counts: DataFrame, group_cols: Sequence[str]) -> Lookup:
    """Return a lookup of each group's minimum (``low``) and maximum (``high``)."""
    return Lookup(
        counts.groupBy(*group_cols).agg(
            F.min("number").alias("low"), F.max("number").alias("high")
        ),
        group_cols,
    )


def bin_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    ranges: Lookup,
    num_bins: int = HISTOGRAM_BINS,
    correct_rounding: bool = False,
) -> DataFrame:
    """Return each group's ``low``, ``high`` and equal-width ``bin_counts`` over that range, including empty bins."""
    bin_index = equal_width_bin(
        col("number"), col("low"), col("high"), num_bins, correct_rounding
    )
    binned = ranges.attach(counts, "inner").withColumn("bin", bin_index)
    return binned.groupBy(*group_cols, "low", "high").agg(_counts_per_bin(num_bins))


def compute_histogram(
    counts: DataFrame,
    group_cols: Sequence[str],
    num_bins: int = HISTOGRAM_BINS,
    correct_rounding: bool = False,
) -> DataFrame:
    """Compute :func:`bin_counts` over each group's own min-max range."""
    return bin_counts(
        counts,
        group_cols,
        compute_value_ranges(counts, group_cols),
        num_bins,
        correct_rounding,
    )
