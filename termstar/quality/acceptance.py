"""Decide which rows of an extract the warehouse accepts.

1. Values are *cleaned*: missing markers and unreadable numbers and dates become null.
2. A row is *sound* if no required value is null and no text is too long.
3. Of the sound rows with one id, the least by the other columns is *kept*. Of the kept courses with
   one code, the lowest id stays.
4. A kept row is *accepted* if the student and the course that it refers to are accepted.

``Accepted`` gives just the surviving rows, lazily. The ``screen_`` functions keep every row, for
loads that quarantine the rest. A rejected row's ``reason`` is the first that applies of
``amount_overflow``, ``required``, ``too_long``, ``repeated_id``, ``repeated_code``,
``unknown_student`` and ``unknown_course``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from termstar.functions import cleaning
from termstar.operators.dedupe import is_skewed, keep_first_per_key, flag_first_per_key
from termstar.operators.frames import select_with_pushdown_barrier
from termstar.operators.joins import lookup_join
from termstar.sources.extracts import Records, read_extract, read_later_extract
from termstar.tables import AMOUNT_TYPE, Field, Table, plain_fields


def quarantine_of(table: Table) -> Table:
    """Define a table's quarantine table: cleaned values, ``raw`` values as text and ``reason``."""
    raw_schema = ", ".join(f"{name}: string" for name in table.columns)
    fields = table.fields + plain_fields(raw=f"struct<{raw_schema}>", reason="string")
    return Table(f"{table.name}_quarantine", fields)


def unknown_parent_reason(parent: Table) -> str:
    """Return the rejection reason for a foreign key with no accepted row in ``parent``."""
    return f"unknown_{parent.key.removesuffix('_id')}"


def missing_parent_predicate(table: Table) -> str:
    """Return a SQL predicate for rows quarantined only for an unknown student or course."""
    reasons = ", ".join(
        f"'{unknown_parent_reason(parent)}'" for parent in table.parents
    )
    return f"reason IN ({reasons})"


def clean_rows(raw: DataFrame, table: Table, *extra_cols: Column | str) -> DataFrame:
    """Clean and cast the table's columns, and append ``extra_cols``.

    Columns that are already typed skip cleaning. Missing optional columns are filled with null.
    """
    dtypes = dict(raw.dtypes)
    cleaned_cols = [
        _clean_column(field, dtypes.get(field.name)).alias(field.name)
        for field in table.fields
    ]
    return select_with_pushdown_barrier(raw, *cleaned_cols, *extra_cols)


def get_valid_rows(
    raw: DataFrame, table: Table, *extra_cols: Column | str
) -> DataFrame:
    """Return the cleaned rows that pass all row-level checks. Supports streaming DataFrames."""
    # Nulls stay null after cleaning, so the not-null filter can be pushed down to the scan.
    df = clean_rows(
        raw.filter(f"NOT ({_missing_required_predicate(table)})"), table, *extra_cols
    )
    return df.filter(
        f"NOT ({_missing_required_predicate(table)}) AND NOT ({_text_too_long_predicate(table)})"
    )


def get_deduplicated_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Deduplicate the valid rows by primary key, then by the unique column if there is one."""
    df = keep_first_per_key(get_valid_rows(raw, table), [table.key], table.attributes)
    return keep_first_per_key(df, [table.unique], [table.key]) if table.unique else df


def get_deduplicated_ids(raw: DataFrame, table: Table) -> DataFrame:
    """Return the ids that remain after validation and deduplication.

    Deduplicating by primary key drops no ids, so only tables with a unique column need full
    deduplication.
    """
    if table.unique:
        return get_deduplicated_rows(raw, table).select(table.key)
    constrained_fields = tuple(
        field for field in table.fields if field.required or field.max_length
    )
    return (
        get_valid_rows(raw, replace(table, fields=constrained_fields))
        .select(table.key)
        .distinct()
    )


class AcceptedRecords(Records):
    """The accepted rows of a raw extract, evaluated lazily for each table."""

    def __init__(self, extract: Records) -> None:
        super().__init__(self._with_known_parents, derived_from=extract)
        self._kept = Records(lambda table: get_deduplicated_rows(extract[table], table))
        self._ids = Records(lambda table: get_deduplicated_ids(extract[table], table))

    def unchecked(self, table: Table) -> DataFrame:
        return self._kept[table]

    def _with_known_parents(self, table: Table) -> DataFrame:
        df = self._kept[table]
        for parent in table.parents:
            df = lookup_join(df, self._ids[parent], [parent.key], "left_semi")
        return df


def read_accepted(spark: SparkSession, folder: str) -> Records:
    """Read the accepted rows of the first extract in a folder."""
    return AcceptedRecords(read_extract(spark, folder))


def read_later_accepted(spark: SparkSession, folder: str) -> Records:
    """Read the accepted rows of the later extract in a folder."""
    return AcceptedRecords(read_later_extract(spark, folder))


def validate_values(raw: DataFrame, table: Table) -> DataFrame:
    """Return every raw row in the quarantine schema, with a ``reason`` on invalid rows.

    ``raw`` is null when it can be rebuilt from the cleaned values, which keeps it out of later
    shuffles for nearly all rows. ``with_raw_text`` restores it.
    """
    dtypes = dict(raw.dtypes)
    raw_aliases = {name: f"_sent_{name}" for name in table.columns if name in dtypes}
    df = clean_rows(
        raw, table, *(col(name).alias(alias) for name, alias in raw_aliases.items())
    )
    changed_predicate = " OR ".join(
        f"{alias} IS DISTINCT FROM CAST({name} AS {dtypes[name]})"
        for name, alias in raw_aliases.items()
    )
    raw_struct = _as_text(
        {name: raw_aliases.get(name, "NULL") for name in table.columns}
    )
    has_overflow = lit(False)
    for name in table.columns_of_type(AMOUNT_TYPE):
        has_overflow |= isnull(name) & cleaning.is_number(
            f"string({raw_aliases[name]})"
        )
    reason = (
        when(has_overflow, "amount_overflow")
        .when(F.expr(_missing_required_predicate(table)), "required")
        .when(F.expr(_text_too_long_predicate(table)), "too_long")
    )
    return df.select(
        *table.columns,
        when(F.expr(changed_predicate), raw_struct).alias("raw"),
        reason.alias("reason"),
    )


def validate_values_and_keys(raw: DataFrame, table: Table) -> DataFrame:
    """Run ``validate_values``, then set a ``reason`` on valid rows that are duplicates."""
    has_skew = is_skewed(raw, table.key)
    df = validate_values(raw, table)
    df = _reject_duplicates(
        df, table.key, [*table.attributes, "raw"], "repeated_id", has_skew
    )
    if table.unique:
        df = _reject_duplicates(
            df, table.unique, [table.key], "repeated_code", lopsided=True
        )
    return df


def validate_foreign_keys(df: DataFrame, table: Table, parents: Records) -> DataFrame:
    """Set a ``reason`` on rows with a foreign key not in ``parents``, unless already rejected."""
    for parent in table.parents:
        parent_keys_df = parents[parent].selectExpr(parent.key, "true AS _known")
        df = lookup_join(df, parent_keys_df, [parent.key])
        df = _reject(df, "_known IS NULL", unknown_parent_reason(parent)).drop("_known")
    return df


def revalidate_quarantined(
    quarantined_df: DataFrame, table: Table, parents: Records
) -> DataFrame:
    """Clear the ``reason`` on quarantined orphan rows whose foreign keys are now in ``parents``."""
    non_fk_reason = F.expr(f"if({missing_parent_predicate(table)}, NULL, reason)")
    return validate_foreign_keys(
        quarantined_df.withColumn("reason", non_fk_reason), table, parents
    )


def with_raw_text(validated_df: DataFrame, table: Table) -> DataFrame:
    """Fill in ``raw`` from the cleaned values for rows that cleaning left unchanged."""
    cleaned_struct = _as_text({name: name for name in table.columns})
    return validated_df.withColumn("raw", coalesce("raw", cleaned_struct))


def _as_text(exprs_by_name: dict[str, str]) -> Column:
    fields_sql = ", ".join(
        f"string({expr}) AS {name}" for name, expr in exprs_by_name.items()
    )
    return F.expr(f"struct({fields_sql})")


def _reject_duplicates(
    df: DataFrame, key: str, order_by: list[str], reason: str, lopsided: bool
) -> DataFrame:
    flagged_df = flag_first_per_key(
        df, key, order_by, F.expr("reason IS NULL"), "_kept", lopsided
    )
    return _reject(flagged_df, "NOT _kept", reason).drop("_kept")


def _reject(df: DataFrame, condition: str, reason: str) -> DataFrame:
    first_reason = f"coalesce(reason, CASE WHEN {condition} THEN '{reason}' END)"
    return df.withColumn("reason", F.expr(first_reason))


def _clean_column(field: Field, source_type: str | None) -> Column:
    if source_type is None and not field.required:
        return lit(None).cast(field.sql_type)
    if source_type != "string":
        return F.expr(f"try_cast({field.name} AS {field.sql_type})")
    if field.max_length:
        return cleaning.to_text(field.name, field.max_length)
    if field.sql_type == "string":
        return cleaning.nullify_missing(field.name)
    if field.sql_type == "date":
        return cleaning.to_date(field.name, field.formats)
    if field.sql_type == AMOUNT_TYPE:
        return cleaning.to_amount(field.name)
    return cleaning.to_integer(field.name, field.sql_type)


def _missing_required_predicate(table: Table) -> str:
    return " OR ".join(
        f"{field.name} IS NULL" for field in table.fields if field.required
    )


def _text_too_long_predicate(table: Table) -> str:
    bounded_fields = [field for field in table.fields if field.max_length]
    return " OR ".join(
        f"(length({field.name}) > {field.max_length}) IS TRUE"
        for field in bounded_fields
    )
