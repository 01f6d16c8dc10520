"""Find inconsistent label spellings that split one report group into several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from termstar.functions import cleaning
from termstar.operators.frames import union_labelled
from termstar.operators.joins import lookup_join
from termstar.sources.extracts import Records
from termstar.tables import COURSES, ENROLMENTS, PAYMENTS, STUDENTS

# The text columns that reports group by.
LABEL_COLUMNS = {
    STUDENTS: ["gender", "country"],
    COURSES: ["department", "level"],
    ENROLMENTS: ["semester", "status"],
    PAYMENTS: ["payment_method"],
}


def find_inconsistent_labels(records: Records) -> DataFrame:
    """Return labels that differ from the most frequent spelling only in case or surrounding spaces.

    The warehouse stores text as received, so reports treat ``2021s2`` as a separate semester. The
    result lists what to fix at the source. Frequency ties go to the spelling that sorts first.
    """
    labels_by_table = {
        table.name: records[table].unpivot([], columns, "column_name", "spelling")
        for table, columns in LABEL_COLUMNS.items()
    }
    counts_df = (
        union_labelled("table_name", labels_by_table)
        .filter("spelling IS NOT NULL")
        .groupBy("table_name", "column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", cleaning.normalize_text("spelling"))
    )
    keys = ["table_name", "column_name", "folded"]
    mode_df = counts_df.groupBy(keys).agg(
        expr("min_by(spelling, struct(-row_count, spelling)) AS usual_spelling"),
        expr("max(row_count) AS usual_row_count"),
    )
    return (
        lookup_join(counts_df, mode_df, keys)
        .filter("spelling != usual_spelling")
        .drop("folded")
    )
