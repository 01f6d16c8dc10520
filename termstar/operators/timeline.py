"""Compute as-of aggregates without materialising a date-range join."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc

from termstar.operators.frames import union_all
from termstar.operators.slicing import LEFT, SlicePlan

# A key's daily aggregates are replicated to each slice, so this should exceed a few years of days.
TIMELINE_SLICE_ROWS = 4_000


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    slice_plan: SlicePlan,
    probe_date_col: str,
    event_date_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
    *,
    later: bool,
) -> DataFrame:
    """Add to each probe row the ``aggregates`` of its key's events on or before its date.

    If ``later`` is set, events on or after its date are used instead. The aggregates are null when
    no events match. ``aggregates`` maps columns that exist only in ``events`` to functions that can
    re-aggregate their own partial results, such as ``F.sum``, ``F.min`` and ``F.max``.

    The inputs are unioned and aggregated with a running window per key, in a single shuffle. For a
    skewed key, the probes are salted and the events are pre-aggregated by day and replicated to
    every slice.
    """
    keys = slice_plan.keys
    probe_columns = probes.columns
    events = events.selectExpr(
        *keys, f"{event_date_col} AS {probe_date_col}", *aggregates
    )
    if slice_plan.counts is not None:
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
        daily_events = (
            slice_plan.large(events).groupBy(*keys, probe_date_col).agg(*agg_exprs)
        )
        events = slice_plan.to_all_slices(
            slice_plan.small(events).unionByName(daily_events), LEFT
        )
        probes = slice_plan.to_one_slice(probes, LEFT)
        keys = [*keys, LEFT]

    window = Window.partitionBy(keys).orderBy(
        desc(probe_date_col) if later else asc(probe_date_col)
    )
    running_aggs = [
        agg_fn(name).over(window).alias(name) for name, agg_fn in aggregates.items()
    ]
    timeline = union_all([probes.selectExpr("*", "true AS _is_probe"), events])
    return (
        timeline.select(*probe_columns, *running_aggs, "_is_probe")
        .filter("_is_probe")
        .drop("_is_probe")
    )
