"""Exact deduplication that handles data skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages: within each task, within each salt bucket, and finally across buckets.
Every stage includes the full text in its grouping key, so a digest collision never merges different texts.
"""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from trackflow.llm.corpus import ROW_KEY_TYPE, join_documents, row_key, text_or_empty
from trackflow.operators.lookup import Lookup
from trackflow.session import SHUFFLE_CLEANUP_SETTINGS, overridden
from trackflow.sources.workspace import materialize

SALT_BUCKETS = 64

Digest = Callable[[bytes], bytes]


def sha256(content: bytes) -> bytes:
    """Return the SHA-256 digest, the default hash for partitioning and identifying texts."""
    return hashlib.sha256(content).digest()


def _hash_batch(batch: pa.RecordBatch, digest: Digest) -> pa.Table:
    """Return each row's key, its ASCII-lowercased text and the digest of that text."""
    content = pc.ascii_lower(batch["text"]).cast(pa.binary())
    digests = pa.array([digest(value.as_py()) for value in content], pa.binary())
    return pa.table({"digest": digests, "content": content, "key": batch["key"]})


def _map_hashed_batches(
    documents: DataFrame,
    digest: Digest,
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from transform(_hash_batch(batch, digest)).to_batches()

    return documents.select(
        row_key().alias("key"), text_or_empty().alias("text")
    ).mapInArrow(process_partition, schema)


def _deduplicate_batch(rows: pa.Table) -> pa.Table:
    """Deduplicate a batch by text, keeping the row with the largest id and adding its ``group_size``."""
    sort_indices = pc.array_sort_indices(
        pc.struct_field(rows["key"], "doc_id"), order="descending"
    )
    text_ids = rows["content"].combine_chunks().dictionary_encode().indices
    groups = pa.table(
        {"text": text_ids.take(sort_indices), "row": sort_indices}
    ).group_by("text", use_threads=False)
    aggregated = groups.aggregate([("row", "first"), ("row", "count")])
    return rows.take(aggregated["row_first"]).append_column(
        "group_size", aggregated["row_count"]
    )


def _deduplicate_texts(documents: DataFrame, salts: int, digest: Digest) -> DataFrame:
    """Return one row per distinct text: ``digest``, ``content``, the canonical row's ``key`` and ``group_size``."""
    aggs = F.max("key").alias("key"), F.sum("group_size").alias("group_size")
    schema = f"digest binary, content binary, key {ROW_KEY_TYPE}, group_size long"
    partials = _map_hashed_batches(documents, digest, _deduplicate_batch, schema)
    salted = partials.groupBy(
        "digest", pmod(xxhash64("key"), lit(salts)).alias("salt"), "content"
    ).agg(*aggs)
    return salted.groupBy("digest", "content").agg(*aggs)


def find_exact_duplicates(
    documents: DataFrame, salts: int = SALT_BUCKETS, digest: Digest = sha256
) -> DataFrame:
    """Return one row per document: ``doc_id``, its group's ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are duplicates if they match after ASCII lowercasing; null is treated as an empty string. Each group keeps
    its largest id, or a null id if it has no other. Rows that repeat the canonical row's id and text count toward the
    group size and are all marked as kept. Documents are joined back to their groups on the digest; if any digests
    collide, the full text is added to the join key.
    """
    canonical = _deduplicate_texts(documents, salts, digest).select(
        "digest", "content", col("key.doc_id").alias("keep_id"), "group_size"
    )
    groups = materialize(canonical.drop("content"))
    join_keys = ["digest"]
    if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
        groups, join_keys = canonical, ["digest", "content"]
    schema = ", ".join(
        [*(f"{name} binary" for name in join_keys), f"key {ROW_KEY_TYPE}"]
    )
    hashed_documents = _map_hashed_batches(
        documents, digest, lambda rows: rows.select([*join_keys, "key"]), schema
    )
    joined = Lookup(
        groups.filter("group_size > 1"), join_keys, uses="group_size"
    ).attach(hashed_documents, costly=True)
    keep_id = coalesce("keep_id", "key.doc_id")
    return joined.select(
        "key.doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("key.doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, salts: int = SALT_BUCKETS, digest: Digest = sha256
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_exact_duplicates` group, even if its canonical row repeats."""
    with overridden(documents.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        canonical_keys = materialize(
            _deduplicate_texts(documents, salts, digest).select("key")
        )
    return join_documents(documents, row_key(), canonical_keys).select("row.*")
