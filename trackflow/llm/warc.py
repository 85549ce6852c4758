"""Build, write and read WARC 1.1 records for web pages, and deduplicate payloads with revisit records.

A record is a row with its raw ``header`` bytes, including any HTTP header, and its ``payload``.
"""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    isnull,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    struct,
    when,
)

from trackflow.llm import task_files
from trackflow.llm.content_archive import ContentArchive, payload_digest
from trackflow.llm.corpus import text_or_empty
from trackflow.operators.lookup import Lookup
from trackflow.session import get_parallelism
from trackflow.sources.datasets import write_and_reload
from trackflow.sources.workspace import materialize

# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
# Pages have no capture timestamp, and a fixed one keeps records identical across reruns.
CAPTURED_AT = "1970-01-01T00:00:00Z"

_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLDING_PATTERN = re.compile(r"\r?\n[ \t]+")
_GZIP_LEVEL = 1
_BATCH_BYTES = 16 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "position": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)


def _build_header(
    record_type: str,
    captured_at: str,
    stored_bytes: Column,
    extra_fields: dict[str, Column],
) -> Column:
    """Build the WARC and HTTP header from ``record_id``, ``uri``, ``page_id``, ``digest`` and ``payload_bytes``."""
    http_prefix = f"HTTP/1.1 200 OK{_LINE_END}Content-Type: text/html; charset=utf-8{_LINE_END}Content-Length: "
    http_header = concat(
        lit(http_prefix), col("payload_bytes").cast("string"), lit(2 * _LINE_END)
    )
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        **extra_fields,
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + stored_bytes,
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def build_response_records(
    pages: DataFrame, captured_at: str = CAPTURED_AT
) -> DataFrame:
    """Build one response record per page, with ``page_id``, ``record_id``, ``uri`` and the UTF-8 HTML as payload.

    Null HTML becomes an empty payload. Control characters in a URL are removed, spaces are percent-encoded, and a
    missing URL becomes ``about:blank``. A record's id is derived from its content.
    """
    payload = text_or_empty("html").cast("binary")
    uri = replace(
        regexp_replace(text_or_empty("url"), r"\p{Cntrl}", ""), lit(" "), lit("%20")
    )
    records = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(uri, lit("")), lit("about:blank")).alias("uri"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
        F.length(payload).alias("payload_bytes"),
    )
    record_hash = md5(concat_ws(" ", "page_id", "uri", "digest", lit(captured_at)))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    header = _build_header("response", captured_at, col("payload_bytes"), {}).alias(
        "header"
    )
    return records.withColumn("record_id", record_id).select(
        "page_id", "record_id", "uri", header, "payload"
    )


def deduplicate_records(
    archive: ContentArchive,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: str = CAPTURED_AT,
) -> DataFrame:
    """Return the archived output of :func:`build_response_records`, using revisit records for duplicate payloads.

    The record with the smallest page id keeps the payload, with null ids sorted last. Rows with the same id, URL
    and HTML are the same record, so they get the same record type.
    """
    headers = archive.headers
    sort_key = struct(
        isnull("record.page_id"), "record.page_id", "record.record_id", "record.uri"
    )
    eligible = headers.filter(col("payload_bytes") >= min_revisit_bytes)
    owners = (
        eligible.groupBy("digest")
        .agg(F.min(sort_key).alias("owner"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    with_owners = Lookup(owners, ["digest"], uses="uses").attach(headers)
    is_duplicate = coalesce(
        col("owner.record_id") != col("record.record_id"), lit(False)
    )
    revisit_fields = {
        "WARC-Profile": lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "WARC-Refers-To": col("owner.record_id"),
        "WARC-Refers-To-Target-URI": col("owner.uri"),
        "WARC-Refers-To-Date": lit(captured_at),
    }
    duplicates = with_owners.filter(is_duplicate).select(
        "record.*", "digest", "payload_bytes", "owner"
    )
    revisits = duplicates.select(
        _build_header("revisit", captured_at, lit(0), revisit_fields), lit(b"")
    )
    return (
        archive.restore(with_owners.filter(~is_duplicate))
        .select("header", "payload")
        .union(revisits)
    )


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``.warc.gz`` files of about ``file_bytes``, with one gzip member per record, and return the manifest.

    The manifest lists each file's ``path`` and number of ``records``, and is saved as ``manifest.parquet``. It is the
    source of truth, since retried tasks may leave orphaned files behind.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["header"], batch["payload"])
        )
        raw_records = (
            b"".join([header.as_buffer(), payload.as_buffer(), _RECORD_END])
            for header, payload in rows
        )
        members = (
            gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in raw_records
        )
        for first_member in members:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            with task_files.create(path) as file:
                count = size = 0
                for member in chain([first_member], members):
                    count, size = count + 1, size + file.write(member)
                    if size >= file_bytes:
                        break
            yield pa.record_batch({"path": [path], "records": [count]})

    contents = records.select("header", coalesce("payload", lit(b"")).alias("payload"))
    return write_and_reload(
        contents.mapInArrow(write_partition, "path string, records long"),
        f"{output_dir}/manifest.parquet",
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yield the fields (with lowercase names), raw header and payload of each record in a stream.

    Raises ``ValueError`` if a record is truncated or a response payload does not match its declared SHA-256.
    """
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {version_line[:40]!r}")
        lines = [version_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        unfolded = _HEADER_FOLDING_PATTERN.sub(
            " ", b"".join(lines[1:]).decode(errors="replace")
        )
        pairs = (line.partition(":") for line in unfolded.split("\n"))
        fields = {name.lower(): value.strip() for name, colon, value in pairs if colon}
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut off"
            )
        payload_start = 0
        if fields.get("content-type", "").startswith("application/http"):
            payload_start = (
                blank_line.end()
                if (blank_line := _BLANK_LINE_PATTERN.search(block))
                else length
            )
        payload = block[payload_start:]
        expected_digest = fields.get("warc-payload-digest", "").lower()
        can_verify = fields.get("warc-type") == "response" and re.fullmatch(
            r"sha256:[0-9a-f]{64}", expected_digest
        )
        if can_verify and not expected_digest.endswith(
            hashlib.sha256(payload).hexdigest()
        ):
            raise ValueError(
                f"The payload of the WARC record {fields.get('warc-record-id')} is damaged"
            )
        yield fields, b"".join([*lines, block[:payload_start]]), payload


def list_warc_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file matching a glob pattern, for archives that have no manifest."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_warc(files: DataFrame) -> DataFrame:
    """Read the ``.warc`` or ``.warc.gz`` files listed in the ``path`` column, streaming each file in a single task.

    Each record has its file's ``path``, its 0-based ``position`` in the file, ``fields``, ``header`` and ``payload``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(task_files.open_stream(path), 1 << 20) as stream:
                for position, (fields, header, payload) in enumerate(
                    parse_records(stream)
                ):
                    buffer.append(
                        (path, position, list(fields.items()), header, payload)
                    )
                    if (size := size + len(header) + len(payload)) >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*buffer)), _RECORD_SCHEMA)
                        buffer, size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), _RECORD_SCHEMA)

    schema = "path string, position long, fields map<string,string>, header binary, payload binary"
    return (
        files.select("path")
        .repartition(get_parallelism(files.sparkSession))
        .mapInArrow(read_partition, schema)
    )


def index_records(records: DataFrame) -> DataFrame:
    """Return one row per :func:`read_warc` record: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``uri``.

    A revisit record takes its payload size and digest from the record it references, whose page id becomes
    ``refers_to``. All three are null if the referenced record is not in the input.
    """
    fields = col("fields")
    page_id = fields["page-id"].try_cast("long")
    payload_info = struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        page_id.alias("page_id"),
    )
    is_revisit = fields["warc-type"].eqNullSafe("revisit")
    metadata = records.select(
        page_id.alias("page_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("uri"),
        when(is_revisit, fields["warc-refers-to"])
        .otherwise(fields["warc-record-id"])
        .alias("holder"),
        when(~is_revisit, payload_info).alias("own"),
    )
    metadata = materialize(metadata)
    originals = metadata.groupBy("holder").agg(
        F.min("own").alias("held"), count_if(isnull("own")).alias("uses")
    )
    resolved = Lookup(originals.filter("uses > 0"), ["holder"], uses="uses").attach(
        metadata
    )
    payload_info = coalesce("own", "held")
    return resolved.select(
        "page_id",
        payload_info.payload_bytes.alias("payload_bytes"),
        payload_info.payload_digest.alias("payload_digest"),
        "record_type",
        when(isnull("own"), col("held.page_id")).alias("refers_to"),
        "uri",
    )
