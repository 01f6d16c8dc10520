"""Replay stored tables through a streaming job in several deliveries, simulating a backfill."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from termstar.sources.scratch import COMPRESSION, Scratch
from termstar.streaming.arrivals import GENERATION
from termstar.tables import Table

DELIVERIES = 3

# Archived CSV files are split into parts of this many lines, which are written in parallel.
PART_LINES = 50_000

_DELIVERY = "delivery"


class LandingZone:
    """A table's landing ``folder`` and the staging area for one extract's pending deliveries."""

    def __init__(self, scratch: Scratch, table: Table, generation: int = 0) -> None:
        self._scratch = scratch
        self.folder = scratch.path(f"landing/{table.name}")
        self.waiting = scratch.path(f"waiting/{table.name}-{generation}")
        self._arrived = f"{self.folder}/{GENERATION}={generation}"
        scratch.make_folder(self._arrived)

    def deliver(self, delivery_index: int) -> None:
        """Move one delivery's files, if any, from staging to the landing folder."""
        partition = f"{_DELIVERY}={delivery_index}"
        if self._scratch.exists(f"{self.waiting}/{partition}"):
            self._scratch.move(
                f"{self.waiting}/{partition}", f"{self._arrived}/{partition}"
            )


def stage_rows(
    landing_zone: LandingZone, df: DataFrame, hash_column: str | None = None
) -> None:
    """Stage rows as deliveries, assigned round-robin or hash-partitioned by ``hash_column``."""
    partition_key = (
        xxhash64(hash_column) if hash_column else monotonically_increasing_id()
    )
    assigned_df = df.withColumn(_DELIVERY, _delivery_index(partition_key))
    assigned_df.write.options(**COMPRESSION).partitionBy(_DELIVERY).parquet(
        landing_zone.waiting
    )


def stage_csv_files(landing_zone: LandingZone, lines: DataFrame) -> None:
    """Stage archived lines as CSV text, keeping all parts of a file in the same delivery."""
    partition_columns = [_DELIVERY, "file_name", "part"]
    assigned_df = lines.withColumns(
        {
            _DELIVERY: _delivery_index(crc32("file_name")),
            "part": expr(f"line_no div {PART_LINES}"),
        }
    )
    # Start each part with a blank line, because the text reader strips a leading byte-order mark.
    blank_lines = (
        assigned_df.select(partition_columns)
        .distinct()
        .withColumn("line_text", lit(""))
    )
    (
        assigned_df.unionByName(blank_lines, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.partitionBy(partition_columns)
        .text(landing_zone.waiting, lineSep="\n")
    )


def watch_staged_csv_files(spark: SparkSession, landing_zone: LandingZone) -> DataFrame:
    """Stream the lines written by ``stage_csv_files``, with locations and original file names."""
    schema = f"value string, {GENERATION} int, {_DELIVERY} int, file_name string, part bigint"
    lines = spark.readStream.schema(schema).text(landing_zone.folder, lineSep="\n")
    return lines.selectExpr(
        "file_name",
        "struct(part, _metadata.file_block_start) AS block",
        "value AS line_text",
    )


def replay(
    start_query: Callable[[], StreamingQuery], landing_zones: Sequence[LandingZone]
) -> None:
    """Move each delivery in turn into all the landing zones and run the query to completion.

    The query is restarted for each delivery, so it resumes from its checkpoint every time.
    """
    for delivery_index in range(DELIVERIES):
        for landing_zone in landing_zones:
            landing_zone.deliver(delivery_index)
        start_query().awaitTermination()


def _delivery_index(partition_key: Column) -> Column:
    return pmod(partition_key, lit(DELIVERIES))
