"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The normalised difference in
compressed size is converted to a probability by logistic calibration on separate labelled documents. Compression
ratio is a second feature, because highly repetitive text compresses equally well with both dictionaries.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from trackflow.llm.corpus import select_id_and_text, text_or_empty
from trackflow.operators.ordering import collect_top_k
from trackflow.sources.filesystem import read_json, write_json
from trackflow.sources.workspace import materialize

SAMPLE_ROWS = 16_000
DICTIONARY_PIECES = 2048
THRESHOLD = 0.7

# Compress in chunks, since back-references within a long text would quickly outweigh the dictionary.
_PIECE_BYTES = 2048
_DICTIONARY_BYTES = 110 << 10
_COMPRESSION_LEVEL = 1
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _compression_features(
    text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor
) -> tuple[float, float]:
    """Return the normalised difference in compressed size and the log of the better compression ratio."""
    n_chunks = max(1, -(-len(text) // _PIECE_BYTES))
    chunks = [
        text[start:stop]
        for start, stop in pairwise(
            len(text) * i // n_chunks for i in range(n_chunks + 1)
        )
    ]
    good_size, bad_size = (
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in (good, bad)
    )
    return (bad_size - good_size) / (bad_size + good_size), np.log(
        min(good_size, bad_size, len(text) or 1) / (len(text) or 1)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class CompressionClassifier:
    """A classifier defined by two dictionaries of at most 110 KiB each and a calibration intercept and slopes."""

    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: tuple[float, ...] = (0.0, 0.0, 0.0)

    def judge(self, text: Column) -> Column:
        """Return a struct column of ``difference``, ``log_ratio`` and ``score``. Empty texts score 0."""

        @arrow_udf("difference double, log_ratio double, score double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _create_compressor(self.good_dictionary), _create_compressor(
                self.bad_dictionary
            )
            for batch in batches:
                texts = batch.cast(pa.binary()).to_pylist()
                features = np.array(
                    [_compression_features(value, *compressors) for value in texts]
                ).reshape(-1, 2)
                scores = _sigmoid(
                    self.calibration[0] + (features * self.calibration[1:]).sum(axis=1)
                )
                scores *= [bool(value) for value in texts]
                yield pa.StructArray.from_arrays(
                    [*features.T, scores], ["difference", "log_ratio", "score"]
                )

        return score_batches(text)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, a quality ``score`` from 0 to 1 and the compressed size ``difference`` per document.

        Scores depend only on the text, so duplicate texts score the same regardless of id. Null and empty texts score 0.
        """
        scored_df = select_id_and_text(documents).select(
            "doc_id", self.judge(col("text")).alias("judged")
        )
        return scored_df.select("doc_id", "judged.score", "judged.difference")

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the documents that score at least ``threshold``, unchanged."""
        return documents.filter(self.judge(text_or_empty()).score >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier as one JSON file."""
        good, bad = (
            base64.b64encode(data).decode()
            for data in (self.good_dictionary, self.bad_dictionary)
        )
        write_json(
            spark, path, {"good": good, "bad": bad, "calibration": self.calibration}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CompressionClassifier":
        """Load a classifier written by :meth:`save`."""
        payload = read_json(spark, path)
        return cls(
            base64.b64decode(payload["good"]),
            base64.b64decode(payload["bad"]),
            tuple(payload["calibration"]),
        )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash. The limit bounds the size of the id broadcast."""
    valid_df = labels.filter(col("quality").isin(0, 1)).select(
        col("doc_id").cast("long"), "quality"
    )
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    texts_df = select_id_and_text(documents)
    matched_df = consistent_df.join(
        texts_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_df = texts_df.filter(col("text") != "").join(
        broadcast(sampled_df), "doc_id"
    )
    return materialize(
        labelled_df.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    )


def _build_dictionary(examples: DataFrame, max_chunks: int) -> bytes:
    """Train a compression dictionary on up to ``max_chunks`` chunks sampled across the examples."""
    text = col("text").cast("binary")
    starts = explode(sequence(lit(1), length(text), lit(_PIECE_BYTES)))
    chunks_df = examples.withColumn("start", starts).select(
        xxhash64("doc_id", "start").alias("draw"),
        substring(text, col("start"), _PIECE_BYTES).alias("piece"),
    )
    chunks = collect_top_k(chunks_df, ["draw"], max_chunks)["piece"]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=50, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to a raw-content dictionary.
        return b"".join(chunks)[:_DICTIONARY_BYTES]


def calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression to smoothed labels (Platt scaling) and return its intercept and slopes."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    if not (n_good and n_bad):
        return float(np.log((n_good + 3) / (n_bad + 1))), *[0.0] * features.shape[1]
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-9)
    inputs = np.column_stack([np.ones(len(features)), (features - mean) / std])

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(inputs @ weights)
        hessian = inputs.T * (scores * (1 - scores)) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (scores - targets) + _RIDGE_PENALTY * weights
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    slopes = weights[1:] / std
    return float(weights[0] - slopes @ mean), *map(float, slopes)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    max_chunks: int = DICTIONARY_PIECES,
) -> CompressionClassifier:
    """Train a classifier from ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    At most ``sample_rows`` labelled documents are used: about half supply up to ``max_chunks`` 2 KiB chunks per
    dictionary, and the rest form the calibration set. Null labels, conflicting labels and labels without text are
    ignored, and ids are deduplicated. If the calibration set has fewer than two classes, every non-empty text scores
    the smoothed fraction of good labels. With no labels that score is 0.75, which passes the default threshold.
    """
    sample = _sample_labelled_documents(documents, labels, sample_rows)
    is_calibration = pmod(xxhash64(lit("calibration"), "doc_id"), lit(2)) == 0
    good, bad = (
        _build_dictionary(
            sample.filter(~is_calibration & (sample.quality == q)), max_chunks
        )
        for q in (1, 0)
    )
    uncalibrated = CompressionClassifier(good, bad)
    scored_df = sample.filter(is_calibration).select(
        "doc_id", "quality", uncalibrated.judge(col("text")).alias("judged")
    )
    table = (
        scored_df.select("doc_id", "quality", "judged.*").toArrow().sort_by("doc_id")
    )
    features = np.column_stack(
        [table["difference"].to_numpy(), table["log_ratio"].to_numpy()]
    )
    return replace(
        uncalibrated, calibration=calibrate(features, table["quality"].to_numpy() == 1)
    )
