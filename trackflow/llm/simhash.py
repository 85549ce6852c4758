"""Near-duplicate detection using SimHash fingerprints indexed in sharded BK-trees.

Fingerprints within a small Hamming distance match exactly on some blocks of bits, so sharding by every combination
of such blocks misses no pair. Each shard becomes a BK-tree, and a fingerprint is queried only against its own shards.
The trees are broadcast if their measured size allows it; otherwise the queries are shuffled to the trees.
"""

from collections.abc import Iterator
from itertools import batched, combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from trackflow.llm.bk_tree import BKForest
from trackflow.llm.components import connected_components, union_components
from trackflow.llm.corpus import join_documents, row_key, text_or_empty
from trackflow.operators.lookup import Lookup
from trackflow.sources.workspace import materialize, materialize_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Approximate maximum number of fingerprints per forest. Larger shards are split across several forests.
FOREST_SIZE = 8192

# Target maximum tree size when choosing shards, assuming uniformly distributed fingerprints.
_TREE_SIZE = 1024
_MAX_MATCHING_BLOCKS = 4
_SHINGLE_BATCH_SIZE = 65_535


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text after lowercasing its ASCII letters.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with fewer than
    ``shingle_words`` words is treated as a single shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(value.as_py(), shingle_words)
                for value in texts.cast(pa.binary())
            ],
            pa.int64(),
        )

    return simhash_batch(text)


def shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that two fingerprints within Hamming distance ``radius`` are equal under at least one.

    Larger inputs use more bits per mask, at the cost of more masks.
    """
    for matching_blocks in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = radius + matching_blocks
        if num_fingerprints <= _TREE_SIZE * 2 ** (64 * matching_blocks / num_blocks):
            break
    blocks = [
        (1 << stop) - (1 << start)
        for start, stop in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, matching_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _row_to_arrays(batch: pa.RecordBatch, row: int, *columns: str) -> list[np.ndarray]:
    return [batch[column][row].values.to_numpy() for column in columns]


def _build_forests(
    fingerprints: DataFrame, count: int, radius: int, forest_size: int
) -> DataFrame:
    """Build the BK-trees of all shards. Small shards share a ``bundle``; oversized bundles are split by ``part``."""
    masks = shard_masks(count, radius)
    shard_keys = (
        xxhash64(lit(i), col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    )
    num_bundles = 2 * count * len(masks) // forest_size + 1
    entries = fingerprints.select(
        "fingerprint", explode(array(*shard_keys)).alias("shard")
    )
    entries = entries.withColumn("bundle", pmod("shard", lit(num_bundles)))
    part_counts = entries.groupBy("bundle").agg(
        ceil(F.count("*") / forest_size).alias("parts")
    )
    part = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))).alias("part")
    grouped = (
        Lookup(part_counts.filter("parts > 1"), ["bundle"], uses="parts")
        .attach(entries)
        .groupBy("bundle", part)
    )
    forest_members = grouped.agg(
        collect_list(struct("shard", "fingerprint")).alias("members")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                BKForest.build(*_row_to_arrays(batch, row, "shard", "fingerprint"))
                for row in range(len(batch))
            ]
            arrays = [
                pa.array(column, pa.list_(pa.int64())) for column in zip(*forests)
            ]
            yield pa.record_batch(
                [batch["bundle"], batch["part"], *arrays],
                ["bundle", "part", *BKForest._fields],
            )

    schema = ", ".join(
        [
            "bundle long",
            "part long",
            *(f"{name} array<long>" for name in BKForest._fields),
        ]
    )
    return forest_members.select(
        "bundle", "part", "members.shard", "members.fingerprint"
    ).mapInArrow(build, schema)


def link_fingerprints(
    fingerprints: DataFrame, count: int, radius: int, forest_size: int = FOREST_SIZE
) -> DataFrame:
    """Return ``(left, right)`` edges that connect any two of ``count`` distinct fingerprints within ``radius`` bits.

    Each search reduces its matches to a spanning forest, so a dense cluster yields roughly one edge per member.
    """
    forests = Lookup(
        _build_forests(fingerprints, count, radius, forest_size), ["bundle", "part"]
    )
    queries = forests.table.select(
        "bundle",
        explode(sequence(lit(0).cast("long"), "part")).alias("part"),
        col("shards").alias("asked_shards"),
        col("fingerprints").alias("asked"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                forest = BKForest(*_row_to_arrays(batch, row, *BKForest._fields))
                shards, query_values = _row_to_arrays(
                    batch, row, "asked_shards", "asked"
                )
                values, inverse = np.unique_inverse(
                    np.concatenate([query_values, forest.fingerprints])
                )
                roots = np.arange(len(values))
                for query_indices, nodes, distances in forest.search(
                    shards, query_values, radius
                ):
                    is_match = distances <= radius
                    union_components(
                        roots,
                        inverse[query_indices[is_match]],
                        inverse[len(query_values) + nodes[is_match]],
                    )
                non_roots = np.flatnonzero(roots != np.arange(len(values)))
                yield pa.record_batch(
                    {"left": values[non_roots], "right": values[roots[non_roots]]}
                )

    return forests.attach(queries, "inner").mapInArrow(search, "left long, right long")


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int, forest_size: int
) -> tuple[DataFrame, ...]:
    """Return each row's ``key`` and ``fingerprint``, and the canonical key (``first``) of each fingerprint's group."""
    fingerprint_column = fingerprint(text_or_empty(), shingle_words).alias(
        "fingerprint"
    )
    rows = materialize(documents.select(row_key().alias("key"), fingerprint_column))
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    fingerprint_stats = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("own"), F.count("*").alias("uses")
    )
    distinct_fingerprints, count = materialize_with_count(fingerprint_stats)
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, count, max_distance, forest_size)
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("own").alias("first"), F.count("*").alias("members")
    )
    with_groups = Lookup(groups.filter("members > 1"), ["root"], uses="members").attach(
        with_roots
    )
    return rows, with_groups.select(
        "fingerprint", "uses", "members", coalesce("first", "own").key.alias("first")
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    forest_size: int = FOREST_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected, transitively, if their fingerprints differ in at most ``max_distance`` bits. Null and
    empty texts have fingerprint zero and are matched like any others. Rows with null ids are matched too, but
    ``component_id`` is null only if no member has an id. Each distinct fingerprint is searched only once.
    """
    rows, groups = _group_by_fingerprint(
        documents, shingle_words, max_distance, forest_size
    )
    duplicates = groups.filter("uses > 1 OR members > 1").select(
        "fingerprint", "uses", col("first.doc_id").alias("first")
    )
    with_groups = Lookup(duplicates, ["fingerprint"], uses="uses").attach(rows)
    return with_groups.select(
        "key.doc_id",
        "fingerprint",
        coalesce("first", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    forest_size: int = FOREST_SIZE,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicates` component: the one with the smallest id."""
    _, groups = _group_by_fingerprint(
        documents, shingle_words, max_distance, forest_size
    )
    return join_documents(
        documents, row_key(), groups.select(col("first").alias("key")).distinct()
    ).select("row.*")
