"""Pipeline from raw documents to training tokens: quality filtering, deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is written to shared
storage and reloaded, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from trackflow.llm.exact_dedup import drop_exact_duplicates
from trackflow.llm.lattice import PieceVocabulary
from trackflow.llm.mixing import cyclic_weights, plan_mix
from trackflow.llm.queries import SOURCE_WEIGHTS, train_classifier, read_table
from trackflow.llm.segmentation import sample_segmentations
from trackflow.llm.simhash import drop_near_duplicates
from trackflow.sources.datasets import write_and_reload, repartition_scan
from trackflow.sources.workspace import get_unique_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``. Null and empty texts are always dropped."""
    return train_classifier(spark, sf_dir).keep_good(repartition_scan(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash group. Texts without words form a single group."""
    return drop_near_duplicates(repartition_scan(docs))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights. Null counts as its own source."""
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).rows()


def segment_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct segmentations for each row. A null or empty text yields one segmentation with no tokens."""
    return sample_segmentations(repartition_scan(docs), PieceVocabulary.load())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_documents),
    ("sentencepiece", segment_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    run_dir = get_unique_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{run_dir}/{name}.parquet")
    return docs
