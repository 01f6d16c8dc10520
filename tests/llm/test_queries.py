"""Tests for the corpus queries and pipeline on the generated tables."""

from __future__ import annotations

import base64
import hashlib
import html
import random
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from termstar.definitions import get_sql_definition
from termstar.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, values

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def column_by_id(folder: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.repeated_passages]
)
def test_query_matches_sql_definition(spark, folder, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        expected = (
            conn.sql(get_sql_definition(query)).to_arrow_table().sort_by("doc_id")
        )
    result = query(spark, folder).toArrow().sort_by("doc_id")
    assert result.schema.types == expected.schema.types
    assert result.to_pylist() == expected.to_pylist()


def test_archive_round_trip_preserves_payload_length_and_digest(spark, folder):
    payloads = {
        i: page.encode() for i, page in column_by_id(folder, "pages", "html").items()
    }
    records_df = queries.archive_round_trip(spark, folder)
    assert to_multiset(
        records_df, "page_id", "payload_bytes", "payload_digest"
    ) == to_multiset(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    )


def test_sharding_and_token_counting_use_full_text(spark, folder):
    texts = {
        i: text.encode()
        for i, text in column_by_id(folder, "documents", "text").items()
    }
    shard_rows = to_multiset(
        queries.shard_assignments(spark, folder), "doc_id", "size", "text_crc32"
    )
    assert shard_rows == to_multiset(
        (i, len(text) + 8, zlib.crc32(text)) for i, text in texts.items()
    )
    byte_counts = to_multiset(queries.token_counts(spark, folder), "doc_id", "n_bytes")
    assert byte_counts == to_multiset((i, len(text)) for i, text in texts.items())


def test_page_texts_extracts_article_text(spark, folder):
    def extract_article(page: str) -> str:
        article_html = re.sub(
            "</?b>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (i, extract_article(page))
        for i, page in column_by_id(folder, "pages", "html").items()
    ]
    assert to_multiset(
        queries.page_texts(spark, folder), "page_id", "text"
    ) == to_multiset(expected)


def test_quality_verdicts_match_labels(spark, folder):
    labels_df = queries.read_table(spark, folder, "labels")
    verdicts_df = (
        queries.quality_verdicts(spark, folder)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    by_label = verdicts_df.filter("toxic = 0").groupBy("quality")
    pass_rates = dict(by_label.agg(expr("avg(int(kept))")).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_toxicity_filter_learns_from_labels(spark, tmp_path):
    # The toxic words are synthetic. Documents with doc_id >= 100 are unlabelled.
    rng, folder = random.Random(11), str(tmp_path)
    toxic_words = [["Zörgle,", "blurfé!"] * (doc_id % 10 == 0) for doc_id in range(120)]
    rows = [
        (i, " ".join(["the", *generate_words(rng, 80), "the", *words]))
        for i, words in enumerate(toxic_words)
    ]
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(100)] + [
        (None, 1),
        (110, None),
    ]
    documents_df = table(spark, "doc_id long, text string", rows)
    documents_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    clean_ids = [doc_id for doc_id in range(120) if doc_id % 10]
    assert (
        values(queries.quality_verdicts(spark, folder).filter("kept"), "doc_id")
        == clean_ids
    )
    assert (
        values(corpus_pipeline.filter_by_quality(spark, documents_df, folder), "doc_id")
        == clean_ids
    )


def run_pipeline(spark, folder, rows: list[tuple], benchmark_text: str):
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "doc_key size document"
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = table(spark, "item_id long, text string", [(0, benchmark_text)])
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    result_df = corpus_pipeline.run(spark, str(folder))
    assert result_df.columns == [*documents_df.columns, "shard", "slot"]
    return result_df


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(10)
    clean_docs = [generate_words(rng, 200) for _ in range(40)]
    benchmark_words = generate_words(rng, 15)
    rejected_docs = [
        clean_docs[0],
        apply_random_edits(rng, clean_docs[1], 2),
        generate_words(rng, 99) + benchmark_words,
        ["junk"] * 90,
    ]
    texts = [*map(" ".join, clean_docs + rejected_docs), *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, ["a", None][doc_id % 2], None)
        for doc_id, text in enumerate(texts)
    ]
    result_df = run_pipeline(
        spark, tmp_path, rows + rows[:3], " ".join(benchmark_words)
    )
    doc_counts = Counter(values(result_df, "doc_id"))
    assert doc_counts == {doc_id: 2 - doc_id % 2 for doc_id in range(40)}
    for row in result_df.collect():
        assert (split_words(row.text), row.n_chars) == (
            clean_docs[row.doc_id],
            len(row.text),
        )
    assert set(Counter(values(result_df, "shard")).values()) == {2, 3}


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], "an item").isEmpty()
