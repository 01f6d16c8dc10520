"""Registry of built-in queries by name. Each takes a SparkSession and a folder of extracts."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termstar.audits import queries as audits
from termstar.models import queries as models
from termstar.plans import queries as loads
from termstar.quality import queries as quality
from termstar.reports import queries as reports
from termstar.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (loads, quality, reports, audits, models, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and not name.startswith("_")
}
