"""Reading CSV deliveries. The damaged files here are made up for the tests."""

from __future__ import annotations

import gzip
from collections import defaultdict
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, transform

from termstar.functions.csv_fields import field_text, split_fields
from termstar.plans.ingest import (
    summarise_file_ingestion,
    ingest_delivery,
    ingested,
    malformed_of,
    parse_student_records,
)
from termstar.sources import csv_multiline
from termstar.sources.csv_delivery import read_delivery
from termstar.sources.store import TableStore
from termstar.streaming.jobs import JOBS, Feed
from termstar.tables import COURSES, ENROLMENTS, NORMALISED_TABLES, PAYMENTS, STUDENTS
from tests import campus
from tests.support import (
    to_multiset,
    create_df,
    collect_rows,
    settings,
    values,
    write_csv_delivery,
    write_files,
)


def parse_fields(spark, lines):
    lines_df = create_df(spark, "line", [(line,) for line in lines])
    fields_df = lines_df.select(split_fields(col("line")).alias("fields"))
    texts_col = transform("fields", lambda _, index: field_text(col("fields"), index))
    return [fields for (fields,) in collect_rows(fields_df.select(texts_col))]


def quote_field(text, force_quotes):
    needs_quotes = force_quotes or any(char in text for char in '",\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


FIELDS = st.tuples(st.text('a ,"\\\té\U0001d504', max_size=6), st.booleans())


@given(st.lists(st.lists(FIELDS, min_size=1, max_size=5), min_size=20, max_size=40))
@hypothesis_settings(max_examples=15, deadline=None, database=None, derandomize=True)
def test_round_trip_preserves_fields(spark, records):
    lines = [",".join(quote_field(*field) for field in record) for record in records]
    assert parse_fields(spark, lines) == [
        [text for text, _ in record] for record in records
    ]


def test_malformed_quoting_returns_null(spark):
    lines = ['a"b', '"a"b', '"a', 'a, "b"', '"a" ,b', '"a\\"b"', '"""']
    assert parse_fields(spark, lines) == [None] * len(lines)


def test_long_lines_are_not_truncated(spark):
    long_field = 'x",' * 200_000
    many_fields = ['"'] * 3_000
    lines = [
        quote_field(long_field, True),
        ",".join(quote_field(text, True) for text in many_fields),
    ]
    assert parse_fields(spark, lines) == [[long_field], many_fields]


@pytest.fixture
def delivery(tmp_path):
    """Create a CSV delivery with an empty students folder for the test to populate."""
    other_tables = {
        name: rows for name, rows in campus.FIRST_EXTRACT.items() if name != "students"
    }
    write_csv_delivery(tmp_path / "in", other_tables)
    (tmp_path / "in" / "students").mkdir()
    return tmp_path / "in"


def test_each_file_is_parsed_with_its_own_header(spark, delivery, scratch):
    north_csv = (
        "\ufeffstudent_id,first_name,date_of_birth\r\n1,Ola,2001-2-3\r\n\r\n2\r\n"
    )
    south_csv = '  \n"shoe","first_name","student_id","student_id"\n"44","NA","3","4"\n'
    (delivery / "students" / "north + 5%.csv").write_bytes(north_csv.encode())
    (delivery / "students" / "south.csv.gz").write_bytes(
        gzip.compress(south_csv.encode())
    )
    students_df = parse_student_records(
        read_delivery(spark, str(delivery)).students, scratch
    )
    assert to_multiset(
        students_df.drop("last_name", "gender", "country")
    ) == to_multiset(
        [
            ("students/north + 5%.csv", 1, "Ola", date(2001, 2, 3), True),
            ("students/north + 5%.csv", 2, None, None, True),
            ("students/south.csv.gz", 3, None, None, False),
        ]
    )


def test_student_records_preserve_overlong_text(spark, delivery, scratch):
    padded = "F" + " " * 30
    (delivery / "students" / "all.csv").write_text(f"gender\n{padded}\n")
    students_df = parse_student_records(
        read_delivery(spark, str(delivery)).students, scratch
    )
    assert values(students_df, "gender") == [padded]


def test_large_file_is_split_across_partitions_with_one_header(
    spark, delivery, scratch
):
    body = "".join(f"Name,{student_id}\n" for student_id in range(5_000))
    (delivery / "students" / "all.csv").write_text(
        "\n" * 5_000 + "first_name,student_id\n" + body
    )
    lines = read_delivery(spark, str(delivery)).students
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        students_df = parse_student_records(lines, scratch).withColumn(
            "task", spark_partition_id()
        )
        assert values(students_df, "student_id") == list(range(5_000))
        assert len(set(values(students_df, "task"))) > 10


def test_lines_above_broadcast_threshold_are_not_shuffled(
    spark, delivery, scratch, capsys
):
    (delivery / "students" / "all.csv").write_text("student_id\n" + "12345\n" * 50_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        parse_student_records(
            read_delivery(spark, str(delivery)).students, scratch
        ).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_malformed_lines_are_quarantined_with_file_name(spark, delivery, store):
    (delivery / "students" / "a.csv").write_text(
        'student_id,country\n1,NO\n2,NO,extra\n3,"NO\n'
    )
    snapshot = ingest_delivery(store, read_delivery(spark, str(delivery)))
    assert values(snapshot.read(ingested(STUDENTS)), "student_id") == [1]
    assert to_multiset(snapshot.read(malformed_of(STUDENTS))) == to_multiset(
        [("students/a.csv", "2,NO,extra"), ("students/a.csv", '3,"NO')]
    )
    assert to_multiset(
        snapshot.read(ingested(COURSES)).drop("file_name")
    ) == to_multiset(campus.COURSES)
    assert snapshot.read(ingested(PAYMENTS)).columns == ["file_name", *PAYMENTS.columns]


def test_rejects_delivery_with_missing_table(spark, tmp_path):
    folder = write_csv_delivery(tmp_path, {"students": campus.STUDENTS})
    with pytest.raises(FileNotFoundError, match="courses"):
        read_delivery(spark, folder)


@pytest.mark.parametrize("pattern", ["2024-*", "2024-0[12]/*.csv"])
def test_glob_unions_matching_deliveries(spark, tmp_path, scratch, pattern):
    for month, student in zip(["2024-01", "2024-02", "2023-12"], campus.STUDENTS):
        write_csv_delivery(
            tmp_path / month, {**campus.FIRST_EXTRACT, "students": [student]}
        )
    students_df = parse_student_records(
        read_delivery(spark, f"{tmp_path}/{pattern}").students, scratch
    )
    assert to_multiset(students_df, "file_name", "student_id") == to_multiset(
        [("2024-01/students.csv", 7), ("2024-02/students.csv", 8)]
    )


def test_empty_file_yields_no_records(spark, delivery, scratch):
    lines = read_delivery(spark, write_files(delivery, {"students.csv": ""})).students
    assert parse_student_records(lines, scratch).isEmpty()


def test_rejects_delivery_with_both_archive_and_csv_files(spark, delivery):
    with pytest.raises(ValueError, match="has both"):
        read_delivery(spark, write_files(delivery, {"csv_lines.parquet": ""}))


def test_csv_files_and_archive_produce_same_tables(spark, data_dir, tmp_path, store):
    archive_dir = data_dir / "sf0.001"
    contents = defaultdict(str)
    for line in (
        pq.read_table(archive_dir / "csv_lines.parquet").sort_by("line_no").to_pylist()
    ):
        contents[line["file_name"]] += line["line_text"] + "\n"
    csv_dir = write_files(tmp_path / "real", contents)
    archive_snapshot, csv_snapshot = (
        ingest_delivery(TableStore.temporary(spark), read_delivery(spark, str(folder)))
        for folder in (archive_dir, csv_dir)
    )
    for table in [
        *map(ingested, NORMALISED_TABLES),
        *map(malformed_of, NORMALISED_TABLES),
    ]:
        assert to_multiset(csv_snapshot.read(table)) == to_multiset(
            archive_snapshot.read(table)
        )
    JOBS["csv-enrolments"](Feed(csv_dir, store)).awaitTermination()
    streamed_df = store.current().read(ingested(ENROLMENTS))
    assert to_multiset(streamed_df) == to_multiset(
        archive_snapshot.read(ingested(ENROLMENTS))
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_fields_can_span_partitions(spark, delivery, scratch, line_end):
    rng = Random(3)
    texts = ["x" + "".join(rng.choices('a ,"\\\n\n\r', k=i % 9)) for i in range(1_500)]
    texts[700] = 'several "blocks" long\n' * 700
    rows = [(i, *texts[2 * i : 2 * i + 2]) for i in range(750)]
    records = [
        ",".join(quote_field(str(value), rng.random() < 0.3) for value in row)
        for row in rows
    ]
    text = line_end.join(["student_id,first_name,last_name", *records])
    write_files(delivery, {"students.csv": text})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        lines = read_delivery(spark, str(delivery), multiline=True).students
    assert to_multiset(
        parse_student_records(lines, scratch), *STUDENTS.columns[:3]
    ) == to_multiset(rows)


def test_unescaped_and_unclosed_quotes_invalidate_only_their_own_line(
    spark, delivery, store
):
    text = 'student_id,last_name\n1,O"Neil\n2,"two\nlines"\n3,"never closed\n4,Fine\n'
    lines = read_delivery(
        spark, write_files(delivery, {"students.csv": text}), multiline=True
    )
    snapshot = ingest_delivery(store, lines)
    assert values(snapshot.read(ingested(STUDENTS)), "last_name") == [
        "Fine",
        "two\nlines",
    ]
    malformed_df = snapshot.read(malformed_of(STUDENTS))
    assert values(malformed_df, "line_text") == ['1,O"Neil', '3,"never closed']


def test_oversized_quoted_field_is_not_treated_as_malformed(
    spark, delivery, store, monkeypatch
):
    monkeypatch.setattr(csv_multiline, "MAX_RECORD_BYTES", 100)
    long_field = "start\n" + "7,Inner\n" * 50 + "end"
    valid_lines = "3,Fine\r\n" * 50
    text = f'student_id,last_name\r\n1,"{long_field}"\r\n2,"stray\r\n{valid_lines}4,O"Neil\r\n'
    lines = read_delivery(
        spark, write_files(delivery, {"students.csv": text}), multiline=True
    )
    snapshot = ingest_delivery(store, lines)
    records = to_multiset(snapshot.read(ingested(STUDENTS)), "student_id", "last_name")
    assert records == {(1, long_field): 1, (3, "Fine"): 50}
    assert values(snapshot.read(malformed_of(STUDENTS)), "line_text") == [
        '2,"stray',
        '4,O"Neil',
    ]
