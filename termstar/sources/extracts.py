"""A container for the four student records tables, and readers for their Parquet extracts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from termstar.session import enable_skew_join_optimisation
from termstar.tables import COURSES, ENROLMENTS, PAYMENTS, STUDENTS, Table

LATER_SUFFIX = "_next"
CHANGES_SUFFIX = "_delta"


class Records:
    """A dataset of students, courses, enrolments and payments, either raw or validated.

    Tables are loaded lazily, so a job needs only the tables that it reads.
    """

    def __init__(
        self,
        table_loader: Callable[[Table], DataFrame],
        derived_from: Records | None = None,
    ) -> None:
        self._open = cache(table_loader)
        self._derived_from = derived_from

    @staticmethod
    def of(derived_from: Records | None = None, **dataframes: DataFrame) -> Records:
        """Create records from DataFrames keyed by table name."""
        return Records(lambda table: dataframes[table.name], derived_from)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    def unchecked(self, table: Table) -> DataFrame:
        """Return the table, possibly including orphan rows with an unknown student or course.

        Orphans never match a validated row on the account key, so one side of that join can skip
        the foreign key check.
        """
        return self[table]

    @property
    def source(self) -> Records:
        """The stored records that these derive from, used as a cheap proxy for size estimates."""
        return self._derived_from.source if self._derived_from else self

    @property
    def students(self) -> DataFrame:
        return self[STUDENTS]

    @property
    def courses(self) -> DataFrame:
        return self[COURSES]

    @property
    def enrolments(self) -> DataFrame:
        return self[ENROLMENTS]

    @property
    def payments(self) -> DataFrame:
        return self[PAYMENTS]


def read_extract(spark: SparkSession, folder: str, suffix: str = "") -> Records:
    """Read raw tables from ``<folder>/<table><suffix>.parquet``, each a file or a folder."""
    enable_skew_join_optimisation(spark)

    def read_table(table: Table) -> DataFrame:
        path = f"{folder}/{table.name}{suffix}.parquet"
        return spark.read.schema(table.raw_schema).parquet(path).select(table.columns)

    return Records(read_table)


def read_later_extract(spark: SparkSession, folder: str) -> Records:
    """Read the raw extract that follows the initial one from ``<folder>/<table>_next.parquet``."""
    return read_extract(spark, folder, LATER_SUFFIX)
