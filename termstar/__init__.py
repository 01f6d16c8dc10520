"""A student-records warehouse on PySpark: validated loads, a star schema and its reports."""

from termstar.plans.refresh import (
    merge_extract,
    refresh_warehouse,
    replay_extract,
    replay_quarantine,
)
from termstar.reports.standard import refresh_reports
from termstar.session import build_session
from termstar.sources.extracts import read_extract
from termstar.sources.store import TableStore
from termstar.views import create_views

__all__ = [
    "TableStore",
    "build_session",
    "create_views",
    "merge_extract",
    "read_extract",
    "refresh_reports",
    "refresh_warehouse",
    "replay_extract",
    "replay_quarantine",
]
