"""Reports and decoding on a few messages whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dialtone.functions.values import call_timestamp
from dialtone.functions.wire import parse_wire, reject_reason
from dialtone.operators import calls as C
from dialtone.operators import cells, load
from dialtone.operators import reports as R
from dialtone.plans import call_reports, lookups
from dialtone.sources.stream import file_message_stream, topic_records
from dialtone.streaming import counts as N
from dialtone.streaming import jobs as J

CALL = '{"call1":"1","call2":"2","calltime":"20180101000000","duration":"0001"}'


@pytest.mark.parametrize("value, want", [
    (CALL, None), (f" {CALL}\n", None), (CALL + " trailing", "malformed"), (CALL + '{"x":1}', "malformed"), (CALL + "]", "malformed"),
    (CALL + "}", "malformed"), (f"{CALL},{CALL}", "malformed"), (CALL + ',"x":1', "malformed"), (None, "malformed"), ("", "malformed"), ("null", "malformed"),
    ("[]", "malformed"), ('"x"', "malformed"), (f"[{CALL}]", "malformed"), (CALL[:-1], "malformed"), ("{}", "missing_field"),
    (CALL.replace('"0001"', "null"), "missing_field"), (CALL.replace("20180101000000", "20181"), "short_calltime"), (CALL.replace('"0001"', "007"), "malformed"),
    # Made-up text that closes a list around it and opens another, and a call with lists of its own.
    (CALL + '],"z":[1', "malformed"), (CALL + '],"z":[{}', "malformed"), (CALL[:-1] + ',"x":[[1],{"y":[2]}]}', None),
])
def test_only_a_whole_json_object_with_all_fields_is_a_call(spark, value, want):
    parsed = spark.createDataFrame([(value,)], "value string").select(F.explode(F.array(parse_wire("value"))).alias("w"))
    assert parsed.select(reject_reason(F.col("w"))).first()[0] == want


@pytest.mark.parametrize("number", ["12.50", "1e3", "0", "-5", "123456789.123456789123456789"])
def test_json_numbers_keep_their_digits(spark, number):
    value = CALL.replace('"0001"', number).replace('{"call1"', r'{"trace":"\"duration\": 7}","call1"')
    assert spark.createDataFrame([(value,)], "value string").select(parse_wire("value")["duration"]).first()[0] == number


def test_call_times_are_real_moments(spark):
    texts = ["20180101235959", "20180101235960", "20180101000000\n", "20180230000000", "20181301000000", "20180101240000", "2018010100000"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(call_timestamp("t")).collect()
    assert [r[0] for r in got] == [dt.datetime(2018, 1, 1, 23, 59, 59)] + [None] * 6


def _keys(spark, calls):
    rows = [(k, json.dumps({"call1": a, "call2": b, "calltime": t, "duration": "0001"})) for k, (a, b, t) in enumerate(calls)]
    return C.call_keys(spark.createDataFrame(rows, "seq long, value string"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


CALLS = [
    ("a", "b", "20171201000000"), ("a", "b", "20171201000000"), ("a", "c", "20180301120000"), ("a", "b", "20180302120000"),
    ("b", "a", "20180301120000"), ("b", "b", "20180401120000"), ("b", "a", "20180601120000"), ("c", "a", "201813"),
]


def test_reactivation_needs_a_silent_month_and_ignores_received_calls(spark):
    assert _rows(R.caller_reactivation(_keys(spark, CALLS))) == [
        ("201803", "a", "201712", 2, 2), ("201806", "b", "201804", 1, 1)]


def test_partner_churn_ends_with_the_last_month_of_calls(spark):
    assert _rows(R.partner_churn(_keys(spark, CALLS))) == [
        ("a", "201712", 1, 1, 0), ("a", "201801", 0, 0, 1), ("a", "201803", 2, 2, 0), ("a", "201804", 0, 0, 2),
        ("b", "201803", 1, 1, 0), ("b", "201804", 1, 1, 1), ("b", "201805", 0, 0, 1), ("b", "201806", 1, 1, 0)]


def test_month_over_month_counts_calls_once_and_looks_back_one_calendar_month(spark):
    assert _rows(R.caller_month_over_month(_keys(spark, CALLS))) == [
        ("a", "201712", 1, 0, 1), ("a", "201803", 2, 0, 2), ("b", "201803", 1, 0, 1), ("b", "201804", 1, 1, 0), ("b", "201806", 1, 0, 1)]


def test_a_line_break_in_a_number_stays_in_one_exported_row(spark, tmp_path):
    value = json.dumps({"call1": "1\n2", "call2": "3", "calltime": "20180101000000", "duration": "1"})
    spark.createDataFrame([(1, 0, 0, dt.datetime(2018, 1, 1), value)], "seq long, kafka_partition int, kafka_offset long, publish_ts timestamp, value string").write.parquet(
        f"{tmp_path}/call_messages.parquet")
    assert [r.line for r in call_reports.pair_report_export(spark, str(tmp_path)).collect()] == ["(1\n2,3,1)"]


def test_cells_default_to_the_info_family_and_the_column_name(spark):
    records = spark.createDataFrame([("k", "x", None, 5)], "id string, name string, gone string, n int")
    got = cells.records_to_cells(records, "id", [(None, None, "name"), ("f", None, "gone"), ("f", "q", "n")])
    assert _rows(got) == [("k", "f", "q", "5"), ("k", "info", "name", "x")]


def test_messages_published_long_before_the_newest_still_count(spark, tmp_path):
    schema = "seq long, kafka_partition int, kafka_offset long, publish_ts timestamp, value string"
    for seq, day in enumerate((10, 20, 5)):
        spark.createDataFrame([(seq, 0, seq, dt.datetime(2018, 1, day), "no json")] * 2, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    J.publish_rate_stream(source).writeStream.outputMode("complete").format("memory").queryName("late_messages").option(
        "checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("late_messages").agg(F.sum("messages")).first()[0] == 3
    N.count_rejects(source, f"{tmp_path}/rejects", f"{tmp_path}/rejects/state", {"availableNow": True}).awaitTermination()
    assert N.sums(spark, f"{tmp_path}/rejects/counts", N.REJECTS).agg(F.sum("rejects")).first()[0] == 3


def _messages(spark, *calls):
    """Made-up messages ``(caller, callee, calltime, duration)``, published an hour apart."""
    rows = [(k, dt.datetime(2018, 5, 1, k), json.dumps(dict(zip(("call1", "call2", "calltime", "duration"), c)))) for k, c in enumerate(calls)]
    return spark.createDataFrame(rows, "seq long, publish_ts timestamp, value string")


def test_a_duration_that_returns_is_a_new_version_and_a_replay_is_none(spark):
    got = C.call_versions(_messages(spark, *[("a", "b", "201801", d) for d in "11211"]))
    assert [(r.version, r.duration, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in got.orderBy("version").collect()] == [
        (1, "1", 0, 2), (2, "2", 2, 3), (3, "1", 3, None)]


def test_calls_in_progress_at_once(spark):
    calls = C.latest_calls(_messages(
        spark, ("a", "b", "20180101235900", "120"), ("c", "a", "20180101235930", "30"), ("a", "a", "20180102000000", "10"),
        ("d", "e", "20180104120000", "172800"), ("d", "e", "20180230000000", "9"), ("d", "f", "20180104120000", "0")))
    assert _rows(load.simultaneous_calls(calls)) == [("a", 2, dt.datetime(2018, 1, 1, 23, 59, 30))]
    assert _rows(load.daily_peak_load(calls)) == [
        (dt.date(2018, 1, 1), 2, dt.datetime(2018, 1, 1, 23, 59, 30)), (dt.date(2018, 1, 2), 2, dt.datetime(2018, 1, 2)),
        (dt.date(2018, 1, 4), 1, dt.datetime(2018, 1, 4, 12)), (dt.date(2018, 1, 5), 1, dt.datetime(2018, 1, 5)),
        (dt.date(2018, 1, 6), 1, dt.datetime(2018, 1, 6))]


def test_erasing_again_removes_nothing(spark):
    store = spark.createDataFrame([("a-b-1", "caller", "caller1", "a"), ("a-b-1", "x", "y", "z"), ("k", "caller", "caller2", "a"), ("aa-b-1", "info", "n", "a")],
                                  "row_key string, family string, qualifier string, value string")
    numbers = spark.createDataFrame([("a",), (None,)], "tel string")
    left = cells.without_subscribers(store, numbers)
    assert _rows(left) == _rows(cells.without_subscribers(left, numbers)) == [("aa-b-1", "info", "n", "a")]


def test_topic_records_need_no_key_and_an_older_record_never_wins(spark, tmp_path):
    def land(*records):
        rows = [(None, CALL.replace("0001", d).encode(), p, o, dt.datetime(2018, 1, day)) for d, p, o, day in records]
        topic_records(spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, timestamp timestamp")).write.mode(
            "append").parquet(f"{tmp_path}/in")
        source = file_message_stream(spark, f"{tmp_path}/in").drop("seq")
        J.ingest_topic(source, f"{tmp_path}/log", f"{tmp_path}/rejects", f"{tmp_path}/state", {"availableNow": True}).awaitTermination()
        return [(r.duration, r.kafka_partition, r.kafka_offset) for r in J.topic_store(spark, f"{tmp_path}/log").collect()]

    assert land(("5", 0, 9, 2), ("6", 1, 3, 2), ("7", 1, 2, 2)) == [("6", 1, 3)]
    J.compact(spark, f"{tmp_path}/log", J.TOPIC_CALLS, C.CALL_KEY, J.TOPIC_ORDER)
    assert land(("8", 5, 99, 1)) == [("6", 1, 3)]
    assert land(("9", 0, 10, 3)) == [("9", 0, 10)]


def test_lookup_writes_rejected_requests_and_reduces_only_requested_messages(spark, small_dir, tmp_path):
    found = lookups.call_lookup_batch(spark, small_dir, f"{tmp_path}/rejects")
    assert _rows(spark.read.parquet(f"{tmp_path}/rejects")) == _rows(lookups.lookup_requests_rejects(spark, small_dir))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [caller") < plan.index("Join LeftSemi")
