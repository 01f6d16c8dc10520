"""Warehouse table definitions: columns, types and constraints.

Cleaning, validation, storage and the integrity checks are all driven by these declarations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
LOAD_TIME_COLUMN = "created_at"

# Payments have no enrolment id, so they join to enrolments by account: one student in one course.
ACCOUNT_KEY = ("student_id", "course_id")


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``max_length`` is measured in code points. ``formats`` lists additional accepted date formats.
    """

    name: str
    sql_type: str
    required: bool = False
    max_length: int | None = None
    formats: tuple[str, ...] = ()

    @property
    def raw_type(self) -> str:
        """The column's type in a raw extract, where dates and amounts are unparsed strings."""
        return "string" if self.sql_type in ("date", AMOUNT_TYPE) else self.sql_type

    def holding(self, expr: str) -> str:
        """Return SQL that casts ``expr`` to this column's type and aliases it to its name."""
        return f"CAST({expr} AS {self.sql_type}) AS {self.name}"


@dataclass(frozen=True)
class Table:
    """A table definition. The primary key, if there is one, is the first field.

    ``unique`` names an additional column with a unique constraint. Each table in ``parents`` is
    referenced by a foreign key with the same name as that parent's primary key. ``year`` is the SQL
    partition expression. ``order`` is the column that files are sorted by in long runs, so
    selective lookups read only a few pages. A ``stamped`` table also stores a load timestamp for
    each row.
    """

    name: str
    fields: tuple[Field, ...]
    unique: str | None = None
    parents: tuple[Table, ...] = ()
    year: str | None = None
    order: str | None = None
    stamped: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The names of all non-key columns."""
        return self.columns[1:]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return (
            (*self.fields, Field(LOAD_TIME_COLUMN, "timestamp_ntz"))
            if self.stamped
            else self.fields
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.sql_type}" for field in self.stored_fields
        )

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{field.name} {field.raw_type}" for field in self.fields)

    @property
    def empty_select(self) -> str:
        """An SQL query that returns an empty result with the stored schema."""
        return f"SELECT {', '.join(field.holding('NULL') for field in self.stored_fields)} LIMIT 0"

    def columns_of_type(self, sql_type: str) -> list[str]:
        return [field.name for field in self.fields if field.sql_type == sql_type]

    def with_date_formats(self, formats: Mapping[str, Sequence[str]]) -> Table:
        """Return a copy of the table with the given additional date formats for each column."""
        fields = (
            replace(field, formats=tuple(formats.get(field.name, ())))
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


def plain_fields(**sql_types: str) -> tuple[Field, ...]:
    """Build fields without constraints, for use in derived tables."""
    return tuple(Field(name, sql_type) for name, sql_type in sql_types.items())


STUDENTS = Table(
    "students",
    (
        Field("student_id", "bigint", required=True),
        Field("first_name", "string", required=True, max_length=100),
        Field("last_name", "string", required=True, max_length=100),
        Field("date_of_birth", "date"),
        Field("gender", "string", max_length=20),
        Field("country", "string", max_length=100),
    ),
    order="student_id",
    stamped=True,
)

COURSES = Table(
    "courses",
    (
        Field("course_id", "bigint", required=True),
        Field("course_code", "string", required=True, max_length=20),
        Field("course_name", "string", required=True, max_length=255),
        Field("department", "string", max_length=100),
        Field("credit_points", "int"),
        Field("level", "string", max_length=50),
    ),
    unique="course_code",
    stamped=True,
)

ENROLMENTS = Table(
    "enrolments",
    (
        Field("enrolment_id", "bigint", required=True),
        Field("student_id", "bigint", required=True),
        Field("course_id", "bigint", required=True),
        Field("enrolment_date", "date", required=True),
        Field("semester", "string", required=True, max_length=20),
        Field("status", "string", required=True, max_length=20),
    ),
    parents=(STUDENTS, COURSES),
    year="year(enrolment_date)",
    order="student_id",
)

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", "bigint", required=True),
        Field("student_id", "bigint", required=True),
        Field("course_id", "bigint", required=True),
        Field("payment_date", "date", required=True),
        Field("amount", AMOUNT_TYPE, required=True),
        Field("payment_method", "string", max_length=50),
    ),
    parents=(STUDENTS, COURSES),
    year="year(payment_date)",
    order="student_id",
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int", required=True),
        Field("date_actual", "date", required=True),
        Field("day", "int"),
        Field("month", "int"),
        Field("year", "int"),
        Field("month_name", "string", max_length=20),
        Field("quarter", "int"),
    ),
)

DIM_STUDENT = Table(
    "dim_student",
    (
        Field("student_key", "bigint", required=True),
        Field("student_id", "bigint", required=True),
        Field("full_name", "string", max_length=255),
        Field("gender", "string", max_length=20),
        Field("country", "string", max_length=100),
    ),
    unique="student_id",
    order="student_id",
)

DIM_COURSE = Table(
    "dim_course",
    (
        Field("course_key", "bigint", required=True),
        Field("course_id", "bigint", required=True),
        Field("course_code", "string", max_length=20),
        Field("course_name", "string", max_length=255),
        Field("department", "string", max_length=100),
        Field("credit_points", "int"),
        Field("level", "string", max_length=50),
    ),
    unique="course_id",
)

FACT_ENROLMENTS = Table(
    "fact_enrolments",
    (
        Field("fact_enrolment_id", "bigint", required=True),
        Field("student_key", "bigint", required=True),
        Field("course_key", "bigint", required=True),
        Field("date_key", "int", required=True),
        Field("enrolment_id", "bigint", required=True),
        Field("payment_id", "bigint"),
        Field("student_id", "bigint", required=True),
        Field("course_id", "bigint", required=True),
        Field("payment_amount", AMOUNT_TYPE),
        Field("enrolment_status", "string", max_length=20),
        Field("semester", "string", max_length=20),
    ),
    parents=(DIM_STUDENT, DIM_COURSE, DIM_DATE),
    year="date_key div 10000",
    order="student_id",
)

PARENT_TABLES = (STUDENTS, COURSES)
CHILD_TABLES = (ENROLMENTS, PAYMENTS)
NORMALISED_TABLES = PARENT_TABLES + CHILD_TABLES
STAR_TABLES = (DIM_DATE, DIM_STUDENT, DIM_COURSE, FACT_ENROLMENTS)
WAREHOUSE_TABLES = NORMALISED_TABLES + STAR_TABLES
