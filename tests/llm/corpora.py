"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = """
    bundle content count digest end fingerprint first judged kept key kind number offset part place quality root row
    salt sample scope score seed shard size start target uses weight word
""".split()

_SYLLABLES = "ba co de fi gu ha jo ké lu mi nö pa ri su ta ve".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, range(16, 0, -1), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [10, 1, 1])[0] for word in words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank, very long and duplicate texts, duplicate rows and ids, and null ids."""
    return [
        (900, None, None),
        (901, "", "a"),
        (902, " \t\n\x0b\x0c\r", "b"),
        (903, generate_prose(903, 30_000), "a"),
        (904, "x" * 20_000, "b"),
        (905, "Ünï 😀 ÉCOLE no break\x1c\x00 ▁mark İ", "é"),
        (906, generate_prose(906, 40), "a"),
        (906, generate_prose(906, 40), "a"),
        (906, generate_prose(907, 40), "b"),
        (-(2**63), generate_prose(908, 40), None),
        (None, generate_prose(908, 40), "a"),
        (None, generate_prose(909, 40), None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's intermediate columns."""
    return df.withColumns(
        {name: lit(f"my {name}") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)
    )


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
