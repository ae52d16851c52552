"""Cells, the salted table, report-table sinks and text exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from dialtone.operators import calls as C
from dialtone.operators import cells as S
from dialtone.operators import reports as R
from dialtone.operators import store as T
from dialtone.operators.decode import accepted_messages
from dialtone.sources.exports import export_lines, read_lines
from dialtone.sources.report_sink import CatalogReportTable
from tests.fixtures import EXPECTED_CALLS, cells_df, messages_df


def test_cells_round_trip(spark):
    cells = S.calls_to_cells(messages_df(spark))
    five = {(r.family, r.qualifier): r.value for r in
            cells.where(F.col("row_key") == "13800000001-13800000002-20180131235959").collect()}
    assert five == {("caller", "caller1"): "13800000001", ("caller", "caller2"): "13800000002",
                    ("info", "calltime"): "20180131235959", ("info", "duration"): "0045"}
    scanned = {(r.caller, r.callee, r.calltime): r.duration_s for r in S.scan_cells(cells).collect()}
    assert scanned == {k: v[1] for k, v in EXPECTED_CALLS.items()}


def test_scan_and_incomplete_rows(spark):
    # Made-up cells: one complete call, one without duration and with a note.
    rows = [("a-b-201801", "caller", "caller1", "a"), ("a-b-201801", "caller", "caller2", "b"),
            ("a-b-201801", "info", "calltime", "201801"), ("a-b-201801", "info", "duration", "0123"),
            ("c-d-201802", "caller", "caller1", "c"), ("c-d-201802", "caller", "caller2", "d"),
            ("c-d-201802", "info", "calltime", "201802"), ("c-d-201802", "info", "note", "x")]
    cells = cells_df(spark, rows)
    scanned = {r.row_key: (r.duration, r.duration_s) for r in S.scan_cells(cells).collect()}
    assert scanned == {"a-b-201801": ("0123", 123), "c-d-201802": (None, None)}
    bad = [(r.row_key, r.missing, r.extra) for r in S.incomplete_rows(cells).collect()]
    assert bad == [("c-d-201802", "info:duration", 1)]


def test_merge_prefers_messages_then_store(spark):
    rows = [("k1", "caller", "caller1", "13800000001"), ("k1", "caller", "caller2", "13800000002"),
            ("k1", "info", "calltime", "20180101000000"), ("k1", "info", "duration", "9999"),
            ("k2", "caller", "caller1", "7"), ("k2", "caller", "caller2", "8"),
            ("k2", "info", "calltime", "20170101000000"), ("k2", "info", "duration", "0001")]
    merged = S.merge_messages_into_store(cells_df(spark, rows), accepted_messages(messages_df(spark)))
    got = {(r.caller, r.callee, r.calltime): (r.source, r.duration) for r in merged.collect()}
    assert got[("13800000001", "13800000002", "20180101000000")] == ("message", "0000")
    assert got[("7", "8", "20170101000000")] == ("store", "0001")


def test_salted_table_reads_back(spark, tmp_out):
    calls = C.latest_calls(messages_df(spark))
    T.write_salted(calls, f"{tmp_out}/salted")
    back = T.read_salted(spark, f"{tmp_out}/salted")
    assert back.count() == len(EXPECTED_CALLS)
    assert dict(back.select("month", F.col("month").alias("m")).dtypes)["month"] == "string"
    pruned = back.where(F.col("month") == "201801")
    assert "PartitionFilters: [isnotnull(month" in pruned._jdf.queryExecution().executedPlan().toString()


def test_report_table_append_overwrite_merge(spark):
    report = R.monthly_call_counts(C.call_keys(messages_df(spark)))
    table = CatalogReportTable.create(spark, report.limit(0))
    table.append(report)
    table.append(report)
    assert table.read().count() == 10
    table.overwrite(report)
    assert table.read().count() == 5
    table.merge(report)
    table.merge(report)
    assert sorted(table.read().collect()) == sorted(report.collect())


def test_text_export(spark, tmp_out):
    pairs = R.pair_call_counts(C.call_keys(messages_df(spark)))
    export_lines(pairs, f"{tmp_out}/pairs", "caller", "callee", "call_count")
    lines = {r.line for r in read_lines(spark, f"{tmp_out}/pairs").collect()}
    assert "(13800000001,13800000002,4)" in lines and len(lines) == 4


def test_rebuild_replaces_an_external_table(spark, tmp_out):
    calls = C.latest_calls(messages_df(spark))
    first = T.rebuild_table(spark, calls, "rebuild_ns", "calls_t", f"{tmp_out}/v1")
    assert first.count() == len(EXPECTED_CALLS)
    second = T.rebuild_table(spark, calls.where(F.col("caller") == "13800000002"), "rebuild_ns", "calls_t", f"{tmp_out}/v2")
    assert second.count() == 1
    assert T.read_salted(spark, f"{tmp_out}/v1").count() == len(EXPECTED_CALLS)
