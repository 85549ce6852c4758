"""A content-addressed archive of records that consist of a ``header`` and a ``payload``.

Payloads are deduplicated and keyed by SHA-256, and the exact header bytes of every record are stored in a separate
table. Joining the two tables restores the original records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    when,
)

from trackflow.functions import quoted
from trackflow.operators.lookup import Lookup
from trackflow.session import SHUFFLE_CLEANUP_SETTINGS, overridden
from trackflow.sources.datasets import open_dataset
from trackflow.sources.filesystem import read_json, write_json

# Estimated per-row overhead in a join, excluding the payload bytes.
_ROW_BYTES = 128


def payload_digest(payload: Column) -> Column:
    """Return the SHA-256 digest of a binary column as a lowercase hex string."""
    return sha2(payload, 256)


@dataclass(frozen=True)
class ContentArchive:
    """An archive stored as a headers table and a deduplicated payloads table.

    ``headers`` has one row per record: ``digest``, ``payload_bytes`` and a ``record`` struct of non-payload columns.
    ``payloads`` has one row per ``digest``, with the ``payload`` and its reference count, ``uses``.
    """

    headers: DataFrame
    payloads: DataFrame
    stored_bytes: int

    @classmethod
    def create(cls, records: DataFrame, folder: str) -> "ContentArchive":
        """Write records to an archive in a new folder.

        Null payloads are stored as empty bytes, and extra columns are stored with the headers. Payloads are
        deduplicated by content, with partial aggregation in each task. Raises ``ValueError`` on a digest collision.
        """
        spark = records.sparkSession
        payload = coalesce("payload", lit(b""))
        digest = payload_digest(payload).alias("digest")
        record_struct = struct(
            *(quoted(name) for name in records.columns if name != "payload")
        ).alias("record")
        payloads = records.groupBy(payload.alias("payload")).agg(
            count("*").alias("uses")
        )
        with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
            payloads.select(digest, "payload", "uses").write.parquet(
                f"{folder}/payloads.parquet", compression="zstd"
            )
        headers = records.select(
            digest, length(payload).cast("long").alias("payload_bytes"), record_struct
        )
        headers.write.parquet(f"{folder}/headers.parquet", compression="zstd")

        stored_headers = open_dataset(spark, f"{folder}/headers.parquet")
        payload_sizes = stored_headers.groupBy("digest").agg(
            F.max("payload_bytes").alias("n")
        )
        digest_count, total_bytes = payload_sizes.agg(
            count("*"), coalesce(F.sum("n"), lit(0))
        ).first()
        if digest_count != open_dataset(spark, f"{folder}/payloads.parquet").count():
            raise ValueError(
                f"The payloads in {folder} do not each have a digest of their own"
            )
        write_json(
            spark,
            f"{folder}/archive.json",
            {"payloads": digest_count, "payload_bytes": total_bytes},
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ContentArchive":
        """Open an archive that was fully written by :meth:`create`."""
        metadata = read_json(spark, f"{folder}/archive.json")
        tables = (
            open_dataset(spark, f"{folder}/{name}.parquet")
            for name in ("headers", "payloads")
        )
        return cls(
            *tables, metadata["payload_bytes"] + _ROW_BYTES * metadata["payloads"]
        )

    def restore(self, headers: DataFrame | None = None) -> DataFrame:
        """Restore the records for ``headers`` (all by default). A missing or corrupt payload fails the query."""
        payload_lookup = Lookup(
            self.payloads, ["digest"], uses="uses", known_bytes=self.stored_bytes
        )
        joined = payload_lookup.attach(
            (self.headers if headers is None else headers).select("digest", "record")
        )
        error = raise_error(concat(lit("Missing or damaged payload "), "digest"))
        verified = when(
            payload_digest(col("payload")) == col("digest"), col("payload")
        ).otherwise(error)
        return joined.select("record.*", verified.alias("payload"))
