"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for a number of epochs. A document's virtual finish time is its
source's cumulative word count, including that document, divided by the source's weight. Sorting by finish time
interleaves the queues so the target proportions hold throughout the mix, which is truncated at the word budget.
When a source is exhausted, its remaining allocation is redistributed to the others by weight.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from trackflow.llm.corpus import WORD_PATTERN, join_documents, row_key, text_or_empty
from trackflow.operators.lookup import Lookup
from trackflow.operators.ordering import add_row_numbers, add_running_sums
from trackflow.sources.workspace import materialize_with_aggregates

MAX_EPOCHS = 3

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for each unlisted source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered_df, _ = add_row_numbers(sources, [asc_nulls_last("source")], "weight")
        weight_index = (col("weight") % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has one row per use of a document, with its ``epoch`` and its word ``offset``."""

    documents: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, source statistics, words ``taken`` and number of ``uses`` per input row."""
        uses_df = self.schedule.groupBy("number").agg(count("*").alias("uses"))
        joined_df = self.sizes.join(uses_df, "number", "left").fillna({"uses": 0})
        words_taken = (col("uses") * col("size")).alias("taken")
        return joined_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            words_taken,
            "uses",
            "source",
            "weight",
        )

    def rows(self, in_order: bool = False) -> DataFrame:
        """Return the original document rows once per scheduled use, in schedule order if ``in_order`` is set."""
        mixed_df = join_documents(
            self.documents, row_key("source"), self.schedule.select("key", "offset")
        )
        return (mixed_df.orderBy("offset") if in_order else mixed_df).select("row.*")


def _words_per_weight(sources: DataFrame, budget: int, epochs: int) -> float:
    """Compute words per unit of weight by water-filling, redistributing the unused share of exhausted sources."""
    fair_share = 0.0
    weight = col("weight")
    capacity = epochs * col("source_size")
    while True:
        is_exhausted = capacity <= fair_share * weight
        totals = F.sum(when(is_exhausted, capacity)), F.sum(when(~is_exhausted, weight))
        allocated_words, active_weight = sources.filter(weight > 0).agg(*totals).first()
        next_share = (
            (budget - (allocated_words or 0)) / active_weight
            if active_weight
            else fair_share
        )
        if next_share <= fair_share:
            return fair_share
        fair_share = next_share


def _build_schedule(sizes: DataFrame, budget: int, epochs: int, seed: int) -> DataFrame:
    """Schedule documents within the budget. Both running sums are range-partitioned to avoid one task per source."""
    eligible_df = sizes.filter("size > 0 AND weight > 0").withColumn(
        "shuffled", xxhash64(lit(seed), "key")
    )
    queued_df = add_running_sums(
        eligible_df.drop("target"),
        ["source"],
        ["shuffled", "key", "number"],
        ["size"],
        skewed=True,
    )
    finish_time = (col("epoch") * col("source_size") + col("size_so_far")) / col(
        "weight"
    )
    uses_df = queued_df.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    ).select(
        "number",
        "key",
        "size",
        "epoch",
        finish_time.alias("finish"),
        lit(0).alias("mix"),
    )
    merged_df = add_running_sums(
        uses_df, ["mix"], ["finish", "key", "number"], ["size"], skewed=True
    )
    offset = (col("size_so_far") - col("size")).alias("offset")
    return merged_df.filter(col("size_so_far") <= budget).select(
        "number", "key", "size", "epoch", "finish", offset
    )


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget: int | None = None,
    epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most ``budget`` words (default: the corpus word count) without shuffling document text.

    Documents are used whole and at most ``epochs`` times, so a source may miss its ``target`` by about one document.
    Null is treated as a regular source. Documents with no words and sources without a positive weight are excluded.
    Duplicate rows and rows with null ids are scheduled normally; ties in finish time are broken by id.
    """
    if epochs < 1:
        raise ValueError("A mix needs at least one epoch")
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_id = monotonically_increasing_id().alias("number")
    counts_df = documents.select(
        row_id, row_key("source").alias("key"), "source", word_count
    )
    counts_df, totals = materialize_with_aggregates(counts_df, words=F.sum("size"))
    budget = (totals["words"] or 0) if budget is None else budget

    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source").alias("boxed")
    weights_df = weighting(
        counts_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    lookup = Lookup(
        weights_df.select(
            join_key, "source_size", greatest("weight", lit(0.0)).alias("weight")
        ),
        ["boxed"],
    )
    target = least(
        epochs * col("source_size"),
        _words_per_weight(lookup.table, budget, epochs) * col("weight"),
    )
    sizes = (
        lookup.attach(counts_df.select("*", join_key))
        .drop("boxed")
        .withColumn("target", target)
    )
    return MixPlan(documents, sizes, _build_schedule(sizes, budget, epochs, seed))
