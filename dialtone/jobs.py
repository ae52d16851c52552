"""The catalogue of runnable jobs, by name.

Every job takes a session and the folder holding the call-record tables
(``call_messages``, ``contact_lines``, ``call_cells``, ``lookup_requests``,
``tb_month_tel`` as ``<name>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dialtone.plans import (
    analytics,
    call_reports,
    directory,
    generation,
    graph,
    lookups,
    quality,
    report_table,
    store,
    streams,
)

_MODULES = (call_reports, directory, lookups, store, quality, report_table, streams, generation, graph, analytics)
_HELPERS = {"java_hash_sql"}


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All jobs by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                jobs[name] = fn
    return jobs
