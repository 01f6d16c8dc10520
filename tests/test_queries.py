"""Tests for every built-in query on three datasets, against its SQL definition where it has one."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from termstar.definitions import has_sql_definition
from termstar.queries import QUERIES
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_reference, write_extracts

QUERIES_WITH_DEFINITION = [
    name for name, query in QUERIES.items() if has_sql_definition(query)
]

RESULT_COLUMNS_TEXT = (Path(__file__).parent / "result_columns.txt").read_text()
RESULT_COLUMNS = dict(line.split(": ") for line in RESULT_COLUMNS_TEXT.splitlines())


@dataclass
class QueryResults:
    folder: str
    results: dict[str, Future]

    def __getitem__(self, name: str) -> pa.Table:
        return self.results[name].result()


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def runs(request, spark, data_dir, tmp_path_factory):
    """Yield the selected queries' results, computed concurrently as small jobs leave most cores idle."""
    if request.param == "generated":
        folder = str(data_dir / "sf0.001")
    else:
        tables = generate_edge_case_tables() if request.param == "awkward" else {}
        folder = write_extracts(tmp_path_factory.mktemp(request.param), tables)

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = dict.fromkeys(case["name"] for case in cases)
    pool = ThreadPoolExecutor(6)
    yield QueryResults(
        folder, {name: pool.submit(run_query, name) for name in query_names}
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITION)
def test_query_matches_sql_definition(runs, name):
    assert_matches_reference(QUERIES[name], runs.folder, runs[name])


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_expected_schema(runs, name):
    schema = from_arrow_schema(runs[name].schema)
    actual = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    assert actual == RESULT_COLUMNS[name]
