from __future__ import annotations

import gzip
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from termstar.llm.warc import read_archives, resolve_revisits, write_archives
from termstar.llm.warc_format import encode_record, labelled_digest, read_records
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"fine")

# Deliberately corrupted gzip members, keyed by the expected error message prefix.
CORRUPT_RECORDS = {
    "broken gzip member": VALID_RECORD[:-12] + bytes(12),
    "not a WARC record": gzip.compress(b"plain text"),
    "wrong content length": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"fine", b"finer")
    ),
    "wrong block digest": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"fine", b"fake")
    ),
    "wrong payload digest": encode_record(
        {"WARC-Payload-Digest": labelled_digest(b"a")}, b"b"
    ),
    "too large": encode_record({}, bytes(5000)),
}


def test_round_trip_preserves_pages(spark, tmp_path):
    # This synthetic payload mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    payloads = [
        random.Random(8).randbytes(300_000).hex(),
        fake_boundary,
        *EDGE_CASE_TEXTS,
        *["copy"] * 20,
    ]
    rows = [
        (page_id, f"https://example.org/é{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]
    rows += [
        rows[0],
        (None, None, "copy"),
        (-1, "https://example.org/a b\r\nPage-ID: 5", "forged"),
    ]
    folder = tmp_path / "odd name 100%"
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "payload sha1 original"
    )
    write_archives(pages_df, str(folder), archive_bytes=2000)
    records_df = resolve_revisits(
        read_archives(spark, str(folder)), "page_id", "payload"
    )
    response_ids = {
        (html or ""): page_id for page_id, _, html in rows if page_id is not None
    }
    assert to_multiset(
        records_df,
        "page_id",
        "string(coalesce(payload, original.payload))",
        "original.page_id",
    ) == Counter(
        (
            page_id,
            html or "",
            None if response_ids[html or ""] == page_id else response_ids[html or ""],
        )
        for page_id, _, html in rows
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[1], urls[None]) == ("https://example.org/é1", None)
    assert urls[-1] == "https://example.org/a%20b%0D%0APage-ID:%205"
    files = list(folder.iterdir())
    assert len(files) > 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(folder))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, "u", html)
        for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    write_archives(table(spark, PAGES_SCHEMA, rows), str(tmp_path), min_revisit_bytes=4)
    revisits_df = read_archives(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert to_multiset(revisits_df, "page_id", "payload_digest") == {
        (2, labelled_digest(b"abcd")): 1
    }


@pytest.mark.parametrize("error", CORRUPT_RECORDS)
def test_reader_continues_after_corrupt_record(error):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[error] + VALID_RECORD), 1000
    )
    assert (before.payload, after.payload) == (b"fine", b"fine")
    assert corrupt.error.startswith(error)
    assert (corrupt.offset, after.offset) == (
        len(VALID_RECORD),
        len(VALID_RECORD + CORRUPT_RECORDS[error]),
    )


def test_truncated_file_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-5])
    with pytest.raises(PythonException, match="the file ends inside it"):
        read_archives(spark, str(tmp_path)).collect()
    lenient_df = read_archives(spark, f"{tmp_path}/*.gz", strict=False)
    assert to_multiset(lenient_df, "offset", "error IS NULL") == {
        (0, True): 1,
        (len(VALID_RECORD), False): 1,
    }


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(VALID_RECORD)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.archives.link./all", tmp_path.as_uri())
    assert to_multiset(
        read_archives(spark, "viewfs://archives/all"), "string(payload)"
    ) == {("fine",): 1}


def test_handles_empty_input(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).isEmpty()
