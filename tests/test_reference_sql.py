"""Every job that has reference SQL gives the same rows as that SQL run in DuckDB.

The SQL sits beside each job as ``<JOB>_SQL``; it is written over the raw
tables and shares none of the Spark code.  Runs on the smallest scale and
on the table copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import inspect
import os

import duckdb
import pytest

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

MODULES = [call_reports, directory, lookups, store, quality, report_table, streams, generation, graph, analytics]
TABLES = ["call_messages", "contact_lines", "call_cells", "lookup_requests", "tb_month_tel"]


def _jobs_with_sql():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and not name.startswith("_") and isinstance(sql, str):
                yield name, fn, sql


JOBS = sorted(_jobs_with_sql(), key=lambda j: j[0])


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def _duckdb(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_every_job_has_a_check():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, folder, name, fn, sql):
    got = fn(spark, folder)
    expected = _duckdb(folder).sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    assert _sorted(got.collect()) == _sorted(expected.fetchall())
