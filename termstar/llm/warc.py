"""Write pages to WARC archives with payload deduplication, and read archives into a DataFrame."""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from termstar.llm.corpus import Workspace, broadcast_if_small, coalesce_empty
from termstar.llm.warc_format import Record, encode_record, read_records
from termstar.operators.joins import lookup_join
from termstar.sources.files import HadoopFileSystem

ARCHIVE_BYTES = 128 << 20
MAX_RECORD_BYTES = 1 << 30

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_PAGES_PER_BATCH = 64

# Maps Hadoop URI schemes to Arrow schemes for the file systems Arrow can stream from.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

# Percent-encode spaces and control characters, which would break a header line.
_URL_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty directory.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest ID becomes
    the response record and the rest become revisit records. Tasks write hidden staging files, and
    only files from attempts Spark accepted are committed by renaming, so executor loss cannot drop
    or duplicate records.

    Null HTML is written as an empty payload. Null IDs sort lowest, and the header for a null ID or
    URL is omitted. Rows with the same ID and payload produce the same record, written once per row.
    Other columns are ignored. Empty input produces an empty directory.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    folder = fs.qualified(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce_empty("html").cast("binary").alias("payload")
    payloads = pages.select("page_id", "url", payload).withColumn(
        "sha1", sha1("payload")
    )
    duplicates = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    with Workspace(pages.sparkSession) as temp_workspace:
        originals = broadcast_if_small(temp_workspace.keep(duplicates.drop("copies")))
        write_partition = partial(
            _write_staged_archives, folder=folder, date=date, limit=archive_bytes
        )
        staged = lookup_join(payloads, originals, ["sha1"]).mapInArrow(
            write_partition, "name string"
        )
        temp_workspace.keep(staged).foreach(
            lambda archive: _commit_archive(folder, archive.name)
        )


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Recursively read ``.warc.gz`` files from a path or glob, returning one row per record.

    Each file is read sequentially by one task, validating lengths and digests. Corrupt records fail
    the job if ``strict`` is set, and otherwise produce a row with an ``error``. Revisit records have
    a null ``payload``. Files are streamed unless only Spark supports the file system, in which case
    each file is loaded in full.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    can_stream = (
        urlsplit(HadoopFileSystem(spark, path).qualified(path)).scheme in _ARROW_SCHEMES
    )
    archives = files.select("path") if can_stream else files.select("path", "content")
    read_partition = partial(
        _read_files, strict=strict, max_record_bytes=max_record_bytes
    )
    return archives.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    ).selectExpr(
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "try_cast(headers['page-id'] AS bigint) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-payload-digest'] AS payload_digest",
        "headers['warc-refers-to'] AS refers_to",
        "*",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response each revisit refers to."""
    responses = (
        records.where("record_type = 'response'")
        .select(col("record_id").alias("wanted"), struct(*columns).alias("original"))
        .dropDuplicates(["wanted"])
    )
    # Non-revisit records join on their own ID, since null join keys would skew them into one task.
    keyed = records.drop("original").withColumn(
        "wanted", coalesce("refers_to", "record_id")
    )
    original = expr("if(record_type = 'revisit', original, NULL)")
    return (
        lookup_join(keyed, responses, ["wanted"])
        .withColumn("original", original)
        .drop("wanted")
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _write_staged_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, limit: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    members = (
        _encode_page(page, date)
        for batch in batches
        for start in range(0, len(batch), _PAGES_PER_BATCH)
        for page in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
    )
    for first_member in members:
        name = f"pages-{uuid.uuid4().hex}{_SUFFIX}"
        with fs.open_output_stream(f"{path}/.{name}", None, _BATCH_BYTES) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                if archive.tell() >= limit:
                    break
        yield pa.record_batch({"name": [name]})


def _commit_archive(folder: str, name: str) -> None:
    fs, path = _resolve_filesystem(folder)
    if fs.get_file_info(f"{path}/{name}").type == FileType.NotFound:
        fs.move(f"{path}/.{name}", f"{path}/{name}")


def _encode_page(page: dict, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"page:{page_id}:{page['sha1']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and page["url"].translate(_URL_ESCAPES),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["original"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    return encode_record(
        headers, http_headers if is_revisit else http_headers + page["payload"]
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, uri in enumerate(batch["path"].to_pylist()):
            if "content" in batch.schema.names:
                stream = pa.BufferReader(batch["content"][index].as_buffer())
            else:
                fs, path = _resolve_filesystem(uri)
                stream = fs.open_input_file(path)
            with BufferedReader(stream, _BATCH_BYTES) as reader:
                yield from _as_batches(
                    uri, read_records(reader, max_record_bytes), strict
                )


def _as_batches(
    archive: str, records: Iterable[Record], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        if strict and record.error:
            raise ValueError(f"{archive}, at byte {record.offset}: {record.error}")
        rows.append({"archive": archive, **vars(record)})
        size += (
            len(archive)
            + len(record.payload or b"")
            + sum(map(len, record.headers.values()))
        )
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
