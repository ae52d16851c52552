"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from dialtone.jobs import catalogue
from dialtone.plans import call_reports, store

STREAMING_OR_WRITING = {
    "ingest_call_stream", "stream_keyed_store", "stream_monthly_counts", "stream_pair_counts",
    "stream_reject_counts", "stream_publish_rate_windows", "stream_late_calls", "stream_to_cells",
    "pair_report_export", "store_snapshot_reports", "store_merge_messages", "store_compact_salted",
    "report_upsert_merge", "report_jdbc_overwrite", "monthly_report_to_database", "produce_call_messages",
    "calls_publish", "salted_call_lookup", "call_graph_components", "call_graph_pagerank", "call_communities",
    "calls_generate", "caller_behavior_clusters", "ingest_unkeyed_topic", "subscriber_erasure", "store_rekey_salted",
}

# Cuts each caller's series of monthly counts in Python, one row per caller; calls are counted before.
SERIES_IN_PYTHON = {"caller_volume_levels"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_message_scan_reads_only_the_value(spark, small_dir):
    plan = _formatted(call_reports.monthly_call_counts(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("job", ["monthly_call_counts", "pair_call_counts", "number_degrees", "distinct_callees_per_month"])
def test_every_shuffle_is_fed_by_a_partial_aggregate(spark, small_dir, job):
    df = getattr(call_reports, job)(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if re.search(r"(^|- )Exchange hashpartitioning", line)]
    assert exchanges
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1] or "Union" in lines[i + 1], plan


def test_snapshot_report_pushes_cell_filter_to_scan(spark, small_dir):
    from dialtone.operators.cells import snapshot_monthly_counts
    from dialtone.sources.tables import read_cells

    plan = _formatted(snapshot_monthly_counts(read_cells(spark, small_dir)))
    assert re.search(r"PushedFilters: \[.*EqualTo\(family,caller\)", plan)


@pytest.mark.parametrize("name", sorted(set(catalogue()) - STREAMING_OR_WRITING - SERIES_IN_PYTHON))
def test_no_python_evaluation_in_batch_jobs(spark, small_dir, name):
    plan = _plan(catalogue()[name](spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize("name", sorted(set(catalogue()) - STREAMING_OR_WRITING))
def test_message_log_is_read_at_most_once(spark, small_dir, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(catalogue()[name](spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"FileScan parquet [^\n]*call_messages", plan)) <= 1


@pytest.mark.parametrize("name", sorted(set(catalogue()) - STREAMING_OR_WRITING))
def test_no_cross_joins(spark, small_dir, name):
    plan = _plan(catalogue()[name](spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
