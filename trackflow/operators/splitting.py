"""Train, validation and test splits with exact sizes."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from trackflow.functions.sampling import SEED, TEST, TRAIN, VALIDATION
from trackflow.operators.ordering import add_row_numbers


def assign_exact_splits(
    df: DataFrame,
    id_column: str,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Assign each id a ``subset``, with test and validation sizes of exactly the given fractions, rounded up.

    Only the ids are sorted, in a random order that depends on the seed alone. Unlike with
    :func:`trackflow.functions.sampling.assign_split`, a few tracks change splits when the catalogue grows.
    """
    hashed = df.select(id_column, xxhash64(lit(seed), id_column).alias("draw"))
    numbered, total = add_row_numbers(hashed, ["draw", id_column], "position")
    n_test, n_validation = (
        math.ceil(Fraction(str(fraction)) * total)
        for fraction in (test_fraction, validation_fraction)
    )
    position = col("position")
    split = (
        when(position < n_test, TEST)
        .when(position < n_test + n_validation, VALIDATION)
        .otherwise(TRAIN)
    )
    return numbered.select(id_column, split.alias("subset"))
