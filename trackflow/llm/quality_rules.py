"""Rule-based quality filtering as a cascade that short-circuits at the first failed rule.

Each rule's cost and rejections are profiled on a sample, and rules are ordered by rejections per unit cost.
The order affects runtime and which rule is reported, but never which documents are kept.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    isnull,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from trackflow.functions import with_pushdown_barrier
from trackflow.llm.corpus import WORD_PATTERN, select_id_and_text, let, text_or_empty

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SAMPLE_ROWS = 2000


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_duplicate_lines(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once.

    A hash check skips texts with no duplicates; for the rest, the n-grams are sorted and compared exactly.
    """
    ngram_count = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        counts = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(counts, lit(0), lambda total, count: total + count)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def text_metrics(text: Column) -> dict[str, Column]:
    """Return text metric columns by name. Each is computed per row, so no shuffle is needed."""
    metrics = {
        "n_words": _count(text, WORD_PATTERN),
        "word_chars": length(regexp_replace(text, r"\s+", "")),
        "n_symbols": _count(text, r"[#*$%&|<>]"),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": let(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), _count_repeated_words
        ),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def standard_rules(text: Column, metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Return rejection predicates by rule name. They suit any language with space-delimited words."""
    n_words = metrics["n_words"]
    n_chars = metrics["word_chars"]

    def exceeds_line_fraction(n_lines: Column, max_fraction: float) -> Column:
        return let(
            n_lines,
            lambda n_lines: (n_lines > 3)
            & (n_lines > max_fraction * _count(text, r"\S[^\n]*")),
        )

    return {
        "too_short": n_words < MIN_WORDS,
        "repeated_passages": 100 * metrics["n_repeat_words"]
        > MAX_REPEAT_PERCENT * n_words,
        "repeated_lines": exceeds_line_fraction(metrics["n_dup_lines"], 0.3),
        "symbols": metrics["n_symbols"] > 0.25 * n_words,
        "word_length": let(
            try_divide(n_chars, n_words), lambda mean: ~mean.between(2, 20)
        ),
        "shouting": _count(text, r"\p{Lu}{2,}") > 0.6 * n_words,
        "exclamations": _count(text, r"[!?]{2,}") > 0.2 * n_words,
        "few_letters": _count(text, r"\p{L}\S*") < 0.5 * n_words,
        "bullet_lines": exceeds_line_fraction(
            _count(text, r"(?md)^[\x20\t]*+[-*•]\x20"), 0.9
        ),
        "cut_off_lines": exceeds_line_fraction(
            _count(text, r"(?md)(?:\.\.\.|…)[\x20\t\r]*+$"), 0.3
        ),
    }


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost per document and its rejection rate among documents that pass the earlier rules."""

    name: str
    nanoseconds: float
    rejection_rate: float


def order_rules(
    costs: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[RuleEstimate]:
    """Order rules greedily by the number of remaining documents rejected per unit cost.

    ``outcomes`` counts documents by the set of rules they fail, so redundant rules are placed last. Ties are broken
    by lower cost, then by name.
    """
    remaining, plan = set(costs), []
    while remaining:
        rejected = {
            name: sum(count for failed, count in outcomes.items() if name in failed)
            for name in remaining
        }
        best = min(
            remaining,
            key=lambda name: (-rejected[name] / max(costs[name], 1), costs[name], name),
        )
        plan.append(
            RuleEstimate(
                best, costs[best], rejected[best] / max(sum(outcomes.values()), 1)
            )
        )
        outcomes = {
            failed: count for failed, count in outcomes.items() if best not in failed
        }
        remaining.remove(best)
    return plan


def plan_cascade(sample: DataFrame, rules: Mapping[str, Column]) -> list[RuleEstimate]:
    """Profile every rule on a sample using the executor's clock, and return the estimates in evaluation order."""
    names = list(rules)

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    exprs = [expr for name in names for expr in (rules[name].cast("long"), nano_time())]
    trace = col("trace")
    traced_df = sample.select(
        with_pushdown_barrier(array(nano_time(), *exprs)).alias("trace")
    )
    failed = array_compact(
        array(*(when(trace[2 * i + 1] == 1, name) for i, name in enumerate(names)))
    )
    elapsed = array(
        *(F.sum(trace[2 * i + 2] - trace[2 * i]) for i in range(len(names)))
    )
    groups = (
        traced_df.groupBy(failed.alias("broken"))
        .agg(F.count("*").alias("rows"), elapsed.alias("spent"))
        .collect()
    )
    sample_size = max(sum(group.rows for group in groups), 1)
    costs = {
        name: sum(group.spent[i] for group in groups) / sample_size
        for i, name in enumerate(names)
    }
    return order_rules(costs, {frozenset(group.broken): group.rows for group in groups})


def first_failed_rule(rules: Mapping[str, Column], plan: list[RuleEstimate]) -> Column:
    """Return the name of the first rule in the plan that rejects a row, or null. Later rules are not evaluated."""
    return reduce(
        lambda cascade, rule: cascade.when(rules[rule.name], rule.name), plan, F
    )


def _sample(documents: DataFrame, sample_rows: int) -> DataFrame:
    return documents.sample(min(1.0, sample_rows / max(documents.count(), 1)), seed=0)


def filter_by_rules(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the documents that pass every rule, unchanged. A rule that evaluates to null counts as passed.

    Metrics are computed lazily, only for documents that reach a rule that needs them.
    """
    rules = rules or standard_rules(text_or_empty(), text_metrics(text_or_empty()))
    return documents.filter(
        first_failed_rule(
            rules, plan_cascade(_sample(documents, sample_rows), rules)
        ).isNull()
    )


def evaluate_rules(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return ``doc_id``, all :func:`text_metrics`, ``kept`` and the ``rejected_by`` rule for each document.

    Null and empty texts have all-zero metrics and are rejected as too short. If a text fails several rules, the one
    reported depends on the profiled costs. Rows are evaluated independently, regardless of id.
    """
    text = col("text")
    metrics = text_metrics(text)

    def add_metrics(df: DataFrame) -> DataFrame:
        metrics_struct = struct(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        return df.withColumn("measures", with_pushdown_barrier(metrics_struct)).select(
            "doc_id", "text", "measures.*"
        )

    texts_df = select_id_and_text(documents)
    rules = standard_rules(text, {name: col(name) for name in metrics})
    plan = plan_cascade(add_metrics(_sample(texts_df, sample_rows)), rules)
    results_df = add_metrics(texts_df).withColumn(
        "rejected_by", with_pushdown_barrier(first_failed_rule(rules, plan))
    )
    return results_df.select(
        "doc_id", *metrics, isnull("rejected_by").alias("kept"), "rejected_by"
    )
