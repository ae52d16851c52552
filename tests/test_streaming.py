"""Streaming jobs: restarts resume without loss or repeats and equal the batch results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dialtone.operators import calls as C
from dialtone.operators import reports as R
from dialtone.sources.stream import file_message_stream
from dialtone.sources.tables import MESSAGES
from dialtone.streaming import counts as N
from dialtone.streaming import jobs as J
from tests.fixtures import EXPECTED_CALLS, WIRE_LINES, messages_df

DRAIN = {"availableNow": True}


def _land(spark, folder, batches):
    """Write each list of (seq, value) as its own Parquet file, in order."""
    for i, lines in enumerate(batches):
        messages_df(spark, lines, ()).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _stream(spark, folder):
    return file_message_stream(spark, folder + "/*", max_files_per_trigger=1)


def test_ingest_restarts_without_loss_or_repeat(spark, tmp_out):
    landing = f"{tmp_out}/landing"
    _land(spark, landing, [WIRE_LINES[:4], WIRE_LINES[4:8]])
    args = (f"{tmp_out}/log", f"{tmp_out}/quarantine", f"{tmp_out}/ck", DRAIN)
    J.ingest(_stream(spark, landing), *args).awaitTermination()
    _land(spark, landing + "-late", [WIRE_LINES[8:], WIRE_LINES[:2]])
    spark.read.parquet(landing + "-late/*").write.mode("append").parquet(f"{landing}/part-900")
    J.ingest(_stream(spark, landing), *args).awaitTermination()
    log = J.read_call_log(spark, f"{tmp_out}/log")
    assert sorted(r.seq for r in log.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    quarantine = {r.seq: r.reason for r in J.read_quarantine(spark, f"{tmp_out}/quarantine").collect()}
    assert quarantine == {10: "missing_field", 11: "malformed", 12: "short_calltime"}
    store = {(r.caller, r.callee, r.calltime): (r.seq, r.duration_s) for r in J.keyed_store(spark, f"{tmp_out}/log").collect()}
    assert store == EXPECTED_CALLS
    compacted = J.compact_keyed_store(spark, f"{tmp_out}/log", f"{tmp_out}/salted")
    assert {(r.caller, r.callee, r.calltime): (r.seq, r.duration_s) for r in compacted.collect()} == EXPECTED_CALLS


def test_running_counts_never_double_count(spark, tmp_out):
    landing = f"{tmp_out}/landing"
    # The correction (seq 5) and the replay (seq 6) arrive in later files than the calls they repeat.
    _land(spark, landing, [WIRE_LINES[:4], WIRE_LINES[4:6]])
    keys_batch = C.call_keys(messages_df(spark))
    for groups, batch in ((N.MONTHLY, R.monthly_call_counts(keys_batch)), (N.PAIRS, R.pair_call_counts(keys_batch))):
        root = f"{tmp_out}/{groups.names[-1]}"
        N.count_calls(_stream(spark, landing), groups, root, f"{root}/ck", DRAIN).awaitTermination()
    # Both counts go on after a stop, from merged and unmerged batches.
    for name, path, schema in (("sum_count", "counts", N.MONTHLY), ("sum_count", "keys", N.KEYS)):
        N.merge_batches(spark, f"{tmp_out}/{name}/{path}", schema)
    messages_df(spark, WIRE_LINES[6:], ()).coalesce(1).write.parquet(f"{landing}/part-900")
    messages_df(spark, WIRE_LINES, ()).coalesce(1).write.parquet(f"{landing}/part-901")
    for groups, batch in ((N.MONTHLY, R.monthly_call_counts(keys_batch)), (N.PAIRS, R.pair_call_counts(keys_batch))):
        root = f"{tmp_out}/{groups.names[-1]}"
        N.count_calls(_stream(spark, landing), groups, root, f"{root}/ck", DRAIN).awaitTermination()
        got = sorted(tuple(r) for r in N.sums(spark, f"{root}/counts", groups).collect())
        assert got == sorted(tuple(r) for r in batch.collect())
        # What is counted needs no state in the stream.
        assert not os.path.isdir(f"{root}/ck/state")


def test_a_retried_batch_counts_once(spark, tmp_out):
    calls = C.call_keys(messages_df(spark))
    for batch_id in (0, 0, 1, 1):
        fresh = N.count_new(calls, batch_id, f"{tmp_out}/keys", C.CALL_KEY, F.col("calltime"))
        assert fresh.count() == (7 if batch_id == 0 else 0)


def _published(spark, rows, path):
    """Made-up messages by seq, minute of publication and value."""
    start = dt.datetime(2018, 6, 1, 12)
    spark.createDataFrame([(s, 0, s, start + dt.timedelta(minutes=m), v) for s, m, v in rows], MESSAGES).coalesce(1).write.parquet(path)


def test_windows_are_reported_when_they_close_when_they_change_and_at_the_end(spark, tmp_out):
    landing, root = f"{tmp_out}/landing", f"{tmp_out}/windows"

    def run():
        N.report_windows(_stream(spark, landing), root, f"{root}/ck", DRAIN).awaitTermination()

    def reports():
        found = spark.read.schema(N.REPORTS).parquet(f"{root}/reports").orderBy("batch_id", "window_start").collect()
        return [(r.batch_id, r.window_start.minute, r.messages, r.bytes) for r in found]

    _published(spark, [(1, 1, "abc"), (2, 9, None)], f"{landing}/a")
    run()
    assert reports() == []
    # The watermark closes the first window; a copy of an old message changes nothing.
    _published(spark, [(3, 12, "x"), (1, 1, "abc")], f"{landing}/b")
    run()
    assert reports() == [(1, 0, 2, 3)]
    # A late message changes the closed window, and the second one closes.
    _published(spark, [(4, 5, "late"), (5, 31, "y"), (3, 12, "x")], f"{landing}/c")
    run()
    assert reports() == [(1, 0, 2, 3), (2, 0, 3, 7), (2, 10, 1, 1)]
    _published(spark, [(5, 31, "y")], f"{landing}/d")
    run()
    N.report_open_windows(spark, root)
    assert len(reports()) == 3
    latest = {(r.window_start.minute, r.messages, r.bytes) for r in N.latest_reports(spark, root).collect()}
    assert latest == {(0, 3, 7), (10, 1, 1), (30, 1, 1)}


def test_closed_months_are_reported_again_when_late_calls_come_in(spark, tmp_out):
    landing, root = f"{tmp_out}/landing", f"{tmp_out}/months"

    def publish(name, rows):
        """Made-up calls by caller, call time and day of publication."""
        value = '{"call1":"%s","call2":"z","calltime":"%s","duration":"1"}'
        spark.createDataFrame([(k, 0, k, dt.datetime.fromisoformat(day), value % (a, t)) for k, (a, t, day) in enumerate(rows)], MESSAGES).coalesce(
            1).write.parquet(f"{landing}/{name}")
        N.report_months(_stream(spark, landing), root, f"{root}/ck", DRAIN).awaitTermination()
        return sorted((r.caller, r.month, r.reported_on.isoformat(), r.sum_count) for r in N.month_reports(spark, root).collect())

    first = publish("a", [("a", "20180510120000", "2018-05-10"), ("a", "20180531235900", "2018-05-31T23:59:59"), ("a", "20181310", "2018-05-10"),
                          ("b", "20180511120000", "2018-06-20")])
    assert first == [("a", "201805", "2018-06-01", 2), ("b", "201805", "2018-06-21", 1)]
    # A replay adds nothing; a call that comes in a year late is reported then.
    second = publish("b", [("a", "20180510120000", "2018-08-01"), ("a", "20180512000000", "2019-06-01")])
    assert second == [first[0], ("a", "201805", "2019-06-02", 3), first[1]]
    # An earlier message that comes last moves its call to the earlier report, also after the batches were merged.
    N.merge_batches(spark, f"{root}/known", N.KNOWN_SINCE)
    N.merge_batches(spark, f"{root}/entries", N.ENTRIES)
    third = publish("c", [("b", "20180511120000", "2018-06-03"), ("a", "20180510120000", "2018-05-11")])
    assert third == [*second[:2], ("b", "201805", "2018-06-04", 1)]
    assert not os.path.isdir(f"{root}/ck/state")


def test_late_calls_side_report(spark, tmp_out):
    # Made-up message published more than a year after the call.
    lines = [(1, '{"call1":"a","call2":"b","calltime":"20170101000000","duration":"1"}'),
             (2, '{"call1":"a","call2":"b","calltime":"20180601115900","duration":"1"}')]
    landing = f"{tmp_out}/landing"
    _land(spark, landing, [lines])
    q = J.start_query(J.late_calls_stream(_stream(spark, landing)), f"{tmp_out}/ck", DRAIN, f"{tmp_out}/late")
    q.awaitTermination()
    late = spark.read.parquet(f"{tmp_out}/late").collect()
    assert [(r.seq, r.lag_s > 86400 * 365) for r in late] == [(1, True)]


def test_an_empty_stream_gives_empty_results(spark, tmp_out):
    landing = f"{tmp_out}/landing"
    _land(spark, landing, [[]])
    J.ingest(_stream(spark, landing), f"{tmp_out}/log", f"{tmp_out}/q", f"{tmp_out}/ck", DRAIN).awaitTermination()
    assert J.read_call_log(spark, f"{tmp_out}/log").count() == 0
    assert J.keyed_store(spark, f"{tmp_out}/log").count() == 0


def test_closed_windows_are_emitted_once_in_append_mode(spark, tmp_out):
    landing = f"{tmp_out}/landing"
    # Publish times are 12:01 to 12:12 (one minute per seq); seq 2 is delivered twice.
    _land(spark, landing, [WIRE_LINES])
    spark.read.parquet(f"{landing}/*").where("seq = 2").write.parquet(f"{landing}/part-900")
    rates = J.publish_rate_stream(_stream(spark, landing), watermark="0 seconds")
    J.start_query(rates, f"{tmp_out}/ck", DRAIN, f"{tmp_out}/rates").awaitTermination()
    rows = spark.read.schema(rates.schema).parquet(f"{tmp_out}/rates").collect()
    assert len(rows) == 1
    first = rows[0]
    assert (first.window_start.minute, first.messages) == (0, 9)
    assert first.bytes == sum(len(v) for s, v in WIRE_LINES if s <= 9)
