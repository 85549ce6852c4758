"""Deterministic sampling and splitting by hashed row id, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, shiftrightunsigned, when, xxhash64

from trackflow.functions import ColumnOrName, as_column

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)
SEED = 42


def is_sampled(id_column: ColumnOrName, fraction: float, salt: str) -> Column:
    """Return true for approximately ``fraction`` of all ids; different salts give independent samples."""
    return shiftrightunsigned(xxhash64(lit(salt), id_column), 11) < fraction * 2.0**53


def shuffle_key(id_column: ColumnOrName, seed: int = SEED) -> Column:
    """Return a hex key that sorts ids in a seeded pseudorandom order, reproducible in any engine with MD5."""
    return md5(concat(lit(f"{seed}:"), as_column(id_column).cast("string")))


def assign_split(
    id_column: ColumnOrName,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    seed: int = SEED,
) -> Column:
    """Assign each id to 'test', 'validation' or 'train'; assignments stay stable as the catalogue grows."""
    key = shuffle_key(id_column, seed)
    cumulative_fractions = test_fraction, test_fraction + validation_fraction
    test_end, validation_end = (
        f"{int(fraction * 0xFFFFFFFF):08x}" for fraction in cumulative_fractions
    )
    return (
        when(key < test_end, TEST)
        .when(key < validation_end, VALIDATION)
        .otherwise(TRAIN)
    )
