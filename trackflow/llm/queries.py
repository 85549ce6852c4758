"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from trackflow.llm.content_archive import ContentArchive
from trackflow.llm.corpus import in_fold
from trackflow.llm.exact_dedup import find_exact_duplicates
from trackflow.llm.html_extraction import extract_main_text
from trackflow.llm.language_model import fit_ngram_model
from trackflow.llm.lattice import PieceVocabulary
from trackflow.llm.mixing import cyclic_weights, plan_mix
from trackflow.llm.quality_classifier import (
    THRESHOLD,
    CompressionClassifier,
    fit_quality_classifier,
)
from trackflow.llm.quality_rules import MAX_REPEAT_PERCENT, MIN_WORDS, evaluate_rules
from trackflow.llm.secret_scan import find_secrets
from trackflow.llm.segmentation import sample_segmentations
from trackflow.llm.simhash import find_near_duplicates
from trackflow.llm.warc import (
    deduplicate_records,
    index_records,
    read_warc,
    build_response_records,
    write_warc,
)
from trackflow.sources.datasets import open_dataset, repartition_scan
from trackflow.sources.tables import get_table_path
from trackflow.sources.workspace import get_unique_run_dir

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)
# Folds held out from training, as (fold, number of folds).
QUALITY_HOLD_OUT = (2, 4)
LANGUAGE_MODEL_HOLD_OUT = (1, 5)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the :data:`TABLES` from a data directory."""
    return open_dataset(spark, get_table_path(folder, name), TABLES[name])


def _load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_scan(read_table(spark, data_dir, name))


def train_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_classifier(documents, labels.filter(~in_fold(*QUALITY_HOLD_OUT)))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and return counts by kind, a digest of the strong findings and all spans."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(_load(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("findings", lambda finding: finding.strong)), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def segment_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, and decode each as a round-trip check."""
    return sample_segmentations(
        _load(spark, data_dir, "documents"), PieceVocabulary.load(model_path)
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, joining its blocks with a single space."""
    articles = extract_main_text(_load(spark, data_dir, "pages"), separator=" ")
    return articles.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_blocks",
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the compression-based quality classifier, holding out a quarter of the labels."""
    scored_df = train_classifier(spark, data_dir).score(
        _load(spark, data_dir, "documents")
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        in_fold(*QUALITY_HOLD_OUT).alias("held_out"),
        "score",
        predicted,
        "difference",
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and evaluate the rule cascade; ``base_failed`` flags short or repetitive documents."""
    results_df = evaluate_rules(_load(spark, data_dir, "documents"))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return results_df.select(
        *results_df.drop("kept", "rejected_by").columns,
        base_failed.alias("base_failed"),
        "kept",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicates(_load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four of five folds."""
    documents = _load(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    model = fit_ngram_model(
        documents.filter(~held_out), get_unique_run_dir(spark, "language-model")
    )
    train_tokens = lit(model.estimator.tokens).cast("long").alias("train_tokens")
    scored_df = model.score(documents)
    count_cols = "n_tokens", "n_known", train_tokens
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources up to the corpus word count, with round-robin weights of 1, 2 and 3 and at most three epochs."""
    return plan_mix(
        _load(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).report()


def archive_pages(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export it as WARC files with revisit records, and index them."""
    folder = output_folder or get_unique_run_dir(spark, "archive")
    archive = ContentArchive.create(
        build_response_records(_load(spark, data_dir, "pages")), f"{folder}/store"
    )
    return index_records(
        read_warc(write_warc(deduplicate_records(archive), f"{folder}/warc"))
    ).drop("uri")


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among its exact duplicates, ignoring ASCII case."""
    groups = find_exact_duplicates(_load(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )
