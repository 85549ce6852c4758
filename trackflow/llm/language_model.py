"""Training and scoring for a corpus-wide n-gram language model stored as sharded trie files in a shared folder.

The model is unpruned and grows with the corpus, so each task holds at most one shard at a time. Texts are not
shuffled; their n-grams are sent to the shards as packets of compact word codes. A bounded set of the most frequent
words is broadcast with their counts and encoded by rank; other words are encoded as a 62-bit hash. N-grams are
partitioned by their last word, or by their last two if the last is frequent, to avoid skew from common words.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from trackflow.functions.matrices import to_list_column, list_lengths
from trackflow.llm import task_files
from trackflow.llm.corpus import (
    binary_array,
    slice_batches_by_bytes,
    bytes_and_offsets,
    select_id_and_text,
    lengths_to_offsets,
    run_starts,
)
from trackflow.llm.ngram_trie import (
    QUANTIZATION_STEP,
    Estimator,
    SharedVocabulary,
    Smoothing,
    Trie,
    build_trie,
)
from trackflow.llm.succinct import decode_varints, encode_varints
from trackflow.operators.lookup import Lookup
from trackflow.operators.ordering import collect_top_k
from trackflow.session import SHUFFLE_CLEANUP_SETTINGS, overridden, get_parallelism
from trackflow.sources.datasets import open_dataset, write_dataset
from trackflow.sources.filesystem import read_json, write_json
from trackflow.sources.workspace import materialize, materialize_with_aggregates

# Maximum number of words to broadcast, at 16 bytes each. Does not affect scores.
FREQUENT_WORDS = 1 << 20
# Training tokens per shard; building a shard uses about 200 bytes of memory per token. Does not affect scores.
SHARD_TOKENS = 1_000_000
# Documents are split across this many sequential scoring passes, so only one pass's packets are on disk at a time.
SCORING_PASSES = 2

_TEXT_BYTES = 4 << 20
_PACKET_BYTES = 1 << 20
_HASHED_CODE_FLAG = 1 << 62
# Unigram scores are quantized to this step so that their sums are exact and order-independent.
_BASE_QUANTIZATION_STEP = 2.0**-32
_SCORE_FIELDS = {
    "doc_id": "long",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the vocabulary hashes, each token's vocabulary index and the per-text token offsets.

    Index 0 is the end-of-text token, represented by the empty string.
    """
    splits = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(splits.flatten()).to_numpy() > 0
    words = splits.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    word_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(splits.value_lengths().to_numpy())
    ]
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [b"", *vocabulary.tolist()]), np.uint64
    )
    tokens = np.insert(
        words.indices.to_numpy().astype(np.intp) + 1, word_offsets[1:], 0
    )
    return (
        (hashes >> 2).view(np.int64) | _HASHED_CODE_FLAG,
        tokens,
        word_offsets + np.arange(len(word_offsets)),
    )


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(codes, categorize=False)


class _NgramBatch:
    """The n-grams of a batch of texts, stored last word first as indices into ``codes``, with their shard routing."""

    def __init__(
        self, texts: pa.Array, frequent_counts: pd.Series, order: int, shards: int
    ):
        hashes, tokens, self.bounds = _tokenize(texts)
        ranks = frequent_counts.index.get_indexer(hashes)
        self.codes = np.where(ranks >= 0, ranks, hashes)
        self.words = [tokens]
        for _ in range(1, order):
            self.words.append(np.roll(self.words[-1], 1))
            self.words[-1][self.bounds[:-1]] = 0
        self._hashes = _hash_codes(self.codes)
        self._is_frequent = ranks >= 0
        self._shards = shards

    def route(self, keep_order: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the token positions sorted by shard, and their shard ids.

        Within a shard, input order is preserved if ``keep_order`` is set; otherwise equal n-grams are grouped by hash.
        """
        last, previous = self.words[:2]
        previous_hashes = _hash_codes(self._hashes)[previous]
        shards = (
            self._hashes[last] + previous_hashes * self._is_frequent[last]
        ) % self._shards
        shard_bits = self._shards.bit_length()
        position_bits = len(last).bit_length()
        sort_keys = shards << (64 - shard_bits) | np.arange(len(last), dtype=np.uint64)
        if not keep_order:
            ngram_hashes = sum(
                (self._hashes[word] for word in self.words), previous_hashes
            )
            sort_keys |= ngram_hashes >> (shard_bits + position_bits) << position_bits
        sort_keys.sort()
        return (sort_keys & (1 << position_bits) - 1).view(np.int64), (
            sort_keys >> (64 - shard_bits)
        ).astype(np.int32)


def _build_packets(
    values: np.ndarray, rows: np.ndarray, shards: np.ndarray
) -> dict[str, pa.Array]:
    """Build one varint-encoded packet per shard. ``rows`` holds indices into ``values`` and must be sorted by shard."""
    data, offsets = bytes_and_offsets(
        binary_array(*encode_varints(values)).take(rows.ravel())
    )
    shard_starts = np.flatnonzero(run_starts(shards))
    boundaries = np.append(shard_starts, len(rows)) * rows.shape[1]
    return {
        "shard": pa.array(shards[shard_starts]),
        "grams": binary_array(data, offsets[boundaries]),
    }


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group the packets of a sorted partition by shard, in size-bounded slices."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "grams", _PACKET_BYTES):
            for start, stop in pairwise(
                [*np.flatnonzero(run_starts(batch["shard"].to_numpy())), len(batch)]
            ):
                yield batch.slice(start, stop - start)

    return groupby(iter_slices(), lambda packets: packets["shard"][0].as_py())


def _unpack_ngrams(packets: pa.RecordBatch, width: int) -> np.ndarray:
    return decode_varints(bytes_and_offsets(packets["grams"])[0]).reshape(-1, width)


def _sum_by_key(rows: np.ndarray) -> np.ndarray:
    """Sum the last column, grouping by all other columns."""
    *key_columns, value_column = map(str, range(rows.shape[1]))
    grouped = pa.table(list(rows.T), [*key_columns, value_column]).group_by(
        key_columns, use_threads=False
    )
    return np.column_stack(
        [
            column.to_numpy()
            for column in grouped.aggregate([(value_column, "sum")]).columns
        ]
    )


def _sum_shard_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the per-shard partial scores by document within each Arrow batch."""
    for batch in batches:
        partials = pa.table(
            [column.flatten() for column in batch.columns], list(_SCORE_FIELDS)
        )
        sums = partials.group_by("doc_id", use_threads=False).aggregate(
            [(name, "sum") for name in list(_SCORE_FIELDS)[1:]]
        )
        yield from sums.rename_columns(list(_SCORE_FIELDS)).to_batches()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:07d}.arrow"


def _count_words(texts: DataFrame, folder: str, frequent_words: int) -> tuple[int, int]:
    """Count tokens, write the most frequent ones, and return the total and distinct token counts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", _TEXT_BYTES):
            hashes, tokens, _ = _tokenize(batch["text"])
            yield pa.record_batch({"word": hashes, "uses": np.bincount(tokens)})

    word_counts = (
        texts.mapInArrow(count_tokens, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    with overridden(texts.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        word_counts, totals = materialize_with_aggregates(
            word_counts, tokens=F.sum("uses"), distinct=count("*")
        )
    histogram = collect_top_k(
        word_counts.groupBy("uses").count(), [desc("uses")], frequent_words + 1
    )
    cutoff = next(
        (
            freq
            for freq, n in zip(histogram["uses"], np.cumsum(histogram["count"]))
            if n > frequent_words
        ),
        0,
    )
    write_dataset(word_counts.where(col("uses") > cutoff), f"{folder}/frequent.parquet")
    return totals["tokens"] or 0, totals["distinct"]


def _broadcast_frequent_words(spark: SparkSession, folder: str) -> Broadcast:
    """Broadcast the frequent word counts, indexed by hash and ordered by word code."""
    word_counts = open_dataset(
        spark, f"{folder}/frequent.parquet", "word long, uses long"
    ).toArrow()
    word_counts = word_counts.sort_by([("uses", "descending"), ("word", "ascending")])
    return spark.sparkContext.broadcast(
        pd.Series(word_counts["uses"].to_numpy(), word_counts["word"].to_numpy())
    )


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model stored in ``folder``, which must be readable by every executor."""

    folder: str
    estimator: Estimator
    shards: int
    frequent: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model that was fully written by :func:`fit_ngram_model`."""
        metadata = read_json(spark, f"{folder}/model.json")
        estimator = Estimator(
            Smoothing(**metadata["smoothing"]),
            metadata["tokens"],
            metadata["distinct_tokens"],
        )
        return cls(
            folder,
            estimator,
            metadata["shards"],
            _broadcast_frequent_words(spark, folder),
        )

    def score(
        self, documents: DataFrame, num_passes: int = SCORING_PASSES
    ) -> DataFrame:
        """Score each input row, returning ``doc_id``, ``n_tokens``, ``n_known`` and two log10 scores.

        ``score`` uses the full model and ``base_score`` uses unigrams only. ``n_known`` counts tokens seen in training.
        Tokens are the ASCII-lowercased words plus an end-of-text token, so a null or empty text has one token. Rows
        with duplicate or null ids are scored independently using temporary surrogate ids.
        """
        texts = select_id_and_text(documents)
        duplicate_ids = Lookup(
            texts.groupBy("doc_id").agg(count("*").alias("uses")).where("uses > 1"),
            ["doc_id"],
            "uses",
        )
        if not duplicate_ids.size:
            return self._score_by_id(texts, num_passes)
        joined = duplicate_ids.attach(texts)
        is_ambiguous = isnull("doc_id") | isnotnull("uses")
        surrogate_id = monotonically_increasing_id().alias("doc_id")
        original_id = col("doc_id").alias("given_id")
        rekeyed = materialize(
            joined.where(is_ambiguous).select(surrogate_id, original_id, "text")
        )
        rekeyed_scores = self._score_by_id(rekeyed.drop("given_id"), num_passes).join(
            rekeyed.drop("text"), "doc_id"
        )
        ambiguous_id_scores = rekeyed_scores.drop("doc_id").withColumnRenamed(
            "given_id", "doc_id"
        )
        return self._score_by_id(
            joined.where(~is_ambiguous).drop("uses"), num_passes
        ).unionByName(ambiguous_id_scores)

    def _score_by_id(self, texts: DataFrame, num_passes: int) -> DataFrame:
        bucket = pmod(xxhash64("doc_id"), lit(num_passes))
        with overridden(texts.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            bucket_scores = [
                materialize(self._score_part(texts.where(bucket == i)))
                for i in range(num_passes)
            ]
        return reduce(DataFrame.union, bucket_scores)

    def _score_part(self, texts: DataFrame) -> DataFrame:
        request_schema = (
            "shard int, grams binary, batch long, doc_id array<long>, lengths binary"
        )
        # Rebalancing splits a skewed shard's requests across tasks, each of which memory-maps the shard file.
        requests = (
            texts.mapInArrow(self._ask, request_schema)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
        )
        response_schema = ", ".join(
            [
                "batch long",
                *(f"{name} array<{dtype}>" for name, dtype in _SCORE_FIELDS.items()),
            ]
        )
        responses = (
            requests.mapInArrow(self._answer, response_schema)
            .repartition("batch")
            .sortWithinPartitions("batch")
        )
        sums = responses.drop("batch").mapInArrow(
            _sum_shard_scores, ", ".join(map(" ".join, _SCORE_FIELDS.items()))
        )
        return sums.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in sums.columns[1:])
        )

    def _shared_words(self) -> SharedVocabulary:
        return SharedVocabulary(
            self.frequent.value.to_numpy(),
            _NgramBatch(pa.array([""]), self.frequent.value, 1, 1).codes[0],
        )

    def _grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _NgramBatch]]:
        for batch in slice_batches_by_bytes(batches, "text", _TEXT_BYTES):
            yield batch, _NgramBatch(
                batch["text"],
                self.frequent.value,
                self.estimator.smoothing.order,
                self.shards,
            )

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-shard packets of each batch's distinct n-grams, each followed by its count."""
        for _, ngrams in self._grams(batches):
            positions, shards = ngrams.route(keep_order=False)
            words = [column[positions] for column in ngrams.words]
            starts = np.flatnonzero(reduce(np.logical_or, map(run_starts, words)))
            counts = np.diff(starts, append=len(positions))
            rows = np.column_stack(
                [*(column[starts] for column in words), len(ngrams.codes) + counts]
            )
            yield pa.record_batch(
                _build_packets(
                    np.append(ngrams.codes, np.arange(counts.max() + 1)),
                    rows,
                    shards[starts],
                )
            )

    def _build(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each shard's trie. Counts are merged incrementally, so memory scales with the distinct n-gram count."""
        width = self.estimator.smoothing.order + 1
        for shard, slices in _group_by_shard(batches):
            buffer = []
            merge_threshold = 2 * self.estimator.tokens // self.shards
            for packets in slices:
                buffer.append(_unpack_ngrams(packets, width))
                if sum(map(len, buffer)) > merge_threshold:
                    buffer = [_sum_by_key(np.concatenate(buffer))]
                    merge_threshold = max(merge_threshold, 2 * len(buffer[0]))
            buffer = np.concatenate(buffer)
            levels = build_trie(
                buffer[:, :-1], buffer[:, -1], self._shared_words(), self.estimator
            )
            with task_files.create(_shard_path(self.folder, shard)) as file:
                with pa.ipc.new_file(file, levels.schema) as writer:
                    writer.write(levels)
            yield pa.record_batch({"bytes": [levels.nbytes]})

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-shard lookup requests containing n-grams, document ids and per-document n-gram counts.

        Each request identifies its source batch by that batch's first ``doc_id``.
        """
        for batch, ngrams in self._grams(batches):
            positions, shards = ngrams.route(keep_order=True)
            packets = _build_packets(
                ngrams.codes,
                np.column_stack([words[positions] for words in ngrams.words]),
                shards,
            )
            doc_indices = np.repeat(np.arange(len(batch)), np.diff(ngrams.bounds))[
                positions
            ]
            starts = np.flatnonzero(run_starts(shards) | run_starts(doc_indices))
            boundaries = np.append(
                np.flatnonzero(run_starts(shards[starts])), len(starts)
            )
            lengths, offsets = encode_varints(np.diff(starts, append=len(doc_indices)))
            doc_ids = pa.ListArray.from_arrays(
                boundaries.astype(np.int32), batch["doc_id"].take(doc_indices[starts])
            )
            packets["batch"] = np.full(len(doc_ids), batch["doc_id"][0].as_py() or 0)
            yield pa.record_batch(
                {
                    **packets,
                    "doc_id": doc_ids,
                    "lengths": binary_array(lengths, offsets[boundaries]),
                }
            )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up each request's n-grams in its shard's trie and yield partial counts and scores per document."""
        for shard, slices in _group_by_shard(batches):
            trie = Trie(
                task_files.memory_map_file(_shard_path(self.folder, shard)),
                self._shared_words(),
                self.estimator,
            )
            for packets in slices:
                counts, scores = trie.look_up(
                    _unpack_ngrams(packets, self.estimator.smoothing.order)
                )
                base_scores = (
                    np.rint(
                        np.log10(self.estimator.unigram(counts))
                        / _BASE_QUANTIZATION_STEP
                    )
                    * _BASE_QUANTIZATION_STEP
                )
                lengths = decode_varints(bytes_and_offsets(packets["lengths"])[0])
                starts, docs_per_packet = lengths_to_offsets(lengths)[
                    :-1
                ], list_lengths(packets["doc_id"])
                sums = (
                    np.add.reduceat(values, starts)
                    for values in (
                        np.sign(counts),
                        base_scores,
                        scores * QUANTIZATION_STEP,
                    )
                )
                columns = (
                    to_list_column(values, docs_per_packet)
                    for values in (lengths, *sums)
                )
                yield pa.record_batch(
                    [packets["batch"], packets["doc_id"], *columns],
                    ["batch", *_SCORE_FIELDS],
                )


def fit_ngram_model(
    documents: DataFrame,
    folder: str,
    smoothing: Smoothing = Smoothing(),
    frequent_words: int = FREQUENT_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> NgramModel:
    """Count all n-grams in the corpus and write the model to ``folder``, which must be new and shared by all executors.

    Null and empty texts contribute only an end-of-text token, and rows are not deduplicated. With no training data,
    every token maps to the unknown word, which then has probability 1.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents).select("text")
    estimator = Estimator(smoothing, *_count_words(texts, folder, frequent_words))
    shards = max(get_parallelism(spark), -(-estimator.tokens // shard_tokens))
    model = NgramModel(
        folder, estimator, shards, _broadcast_frequent_words(spark, folder)
    )
    # Ensure every shard writes a file, so a missing file indicates an error rather than an empty shard.
    empty_packets = spark.range(shards, numPartitions=1).select(
        col("id").cast("int"), lit(b"")
    )
    packets = texts.mapInArrow(model._count, "shard int, grams binary").union(
        empty_packets
    )
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        shard_sizes = packets.repartitionById(shards, "shard").mapInArrow(
            model._build, "bytes long"
        )
        [(trie_bytes,)] = shard_sizes.agg(F.sum("bytes")).collect()
    write_json(
        spark,
        f"{folder}/model.json",
        {**asdict(estimator), "shards": shards, "trie_bytes": trie_bytes},
    )
    return model
