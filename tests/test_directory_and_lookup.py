"""Contact directory parsing and lookup requests on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from dialtone.functions.values import salt_bucket
from dialtone.operators import calls as C
from dialtone.operators import contacts as K
from dialtone.operators import lookup as L
from dialtone.operators import reports as R
from tests.fixtures import EXPECTED_RANGES, contacts_df, messages_df, requests_df


def test_contacts_load_and_rejects_partition_lines(spark):
    lines = contacts_df(spark)
    loaded = {r.line_no: (r.tel, r.name) for r in K.contacts_load(lines).collect()}
    rejects = {r.line_no: r.reason for r in K.contacts_rejects(lines).collect()}
    assert loaded == {1: ("13800000001", "张三"), 2: ("13800000002", '"Bo"'), 5: ("01000000003", "Cam"),
                      7: ("13800000001", "Zhang San")}
    assert rejects == {3: "no_name", 4: "no_name", 6: "no_tel", 8: "no_tel"}


def test_directory_names_take_first_line(spark):
    names = {r.tel: r.name for r in K.directory_names(K.contacts_load(contacts_df(spark))).collect()}
    assert names["13800000001"] == "张三"


def test_duplicates(spark):
    dups = K.duplicate_numbers(K.contacts_load(contacts_df(spark))).collect()
    assert [(d.tel, d.entries, d.names, d.first_line_no) for d in dups] == [("13800000001", 2, 2, 1)]


def test_request_rejects(spark):
    got = {r.request_id: r.reason for r in L.request_rejects(requests_df(spark)).collect()}
    assert got == {5: "no_tel", 6: "bad_start", 7: "bad_end"}


def test_month_scan_ranges(spark):
    rows = L.month_scan_ranges(requests_df(spark)).orderBy("request_id", "month").collect()
    assert [(r.request_id, r.tel, r.month, r.salt) for r in rows] == EXPECTED_RANGES
    first = rows[0]
    assert first.start_row == "0_13301234567_201810" and first.stop_row == "0_13301234567_201810|"


def test_lookup_returns_whole_months(spark):
    calls = C.latest_calls(messages_df(spark))
    found = L.calls_lookup(requests_df(spark), calls).collect()
    by_request = {}
    for r in found:
        by_request.setdefault(r.request_id, set()).add(r.calltime)
    assert by_request == {
        2: {"20180101000000", "20180201000000", "20180131235959", "20180230000000"},
        4: {"20180101000000"},
    }


def test_lookup_counts_match_lookup_rows(spark):
    msgs = messages_df(spark)
    counts = {r.request_id: (r.months, r.calls) for r in
              L.lookup_call_counts(requests_df(spark), R.monthly_call_counts(C.call_keys(msgs))).collect()}
    assert counts == {1: (4, 0), 2: (2, 4), 3: (0, 0), 4: (1, 1)}


def test_salted_lookup_prunes_partitions(spark, tmp_out):
    from dialtone.operators import store as T

    calls = C.latest_calls(messages_df(spark))
    T.write_salted(calls, f"{tmp_out}/salted")
    salted = T.read_salted(spark, f"{tmp_out}/salted")
    found = L.calls_lookup_salted(salted, requests_df(spark))
    plain = L.calls_lookup(requests_df(spark), calls)
    assert sorted(found.collect()) == sorted(plain.collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_contact_file_round_trip(spark, tmp_out):
    from dialtone.sources.contact_file import read_contact_file

    # Made-up directory export with a byte-order mark, a CRLF line, a bad line and a blank line.
    text = "﻿13800000001\tAnna\r\n13800000002\tBo\n13800000009\n\n01000000003\tCam\n"
    path = f"{tmp_out}/contacts.tsv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    lines = read_contact_file(spark, path)
    loaded = [(r.tel, r.name) for r in K.contacts_load(lines).orderBy("line_no").collect()]
    assert loaded == [("13800000001", "Anna"), ("13800000002", "Bo"), ("01000000003", "Cam")]
    assert sorted(r.reason for r in K.contacts_rejects(lines).collect()) == ["no_name", "no_tel"]


def test_upsert_on_top_of_an_existing_table(spark):
    from tests.fixtures import WIRE_LINES

    first = C.latest_calls(messages_df(spark, WIRE_LINES[:5], ()))
    later = messages_df(spark, WIRE_LINES[5:] + WIRE_LINES[1:2], ())
    merged = C.upsert_calls(C.accepted_messages(later), existing=first)
    whole = C.latest_calls(messages_df(spark))
    assert sorted(merged.collect()) == sorted(whole.collect())


def _busy_number(spark):
    """One number with 40 calls in a month and 1,000 requests for them."""
    calls = spark.range(40).selectExpr("'1' AS caller", "'1' AS callee", "concat('201801010000', lpad(id, 2, '0')) AS calltime", "1 AS duration_s", "'201801' AS month")
    requests = spark.range(1000).selectExpr("id AS request_id", "'1' AS tel", "'201801' AS start_time", "'201801' AS end_time")
    return calls, requests


def _largest_share(spark, found):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        sizes = [r["count"] for r in found().groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 40_000
    return max(sizes) / sum(sizes)


def test_a_busy_number_is_looked_up_by_several_tasks(spark):
    calls, requests = _busy_number(spark)
    assert _largest_share(spark, lambda: L.calls_lookup(requests, calls)) < 0.6


def test_received_calls_of_a_busy_number_are_looked_up_by_several_tasks(spark):
    calls, requests = _busy_number(spark)
    index = calls.withColumn("salt", salt_bucket("callee", "month"))
    assert _largest_share(spark, lambda: L.received_lookup(index, requests)) < 0.6


def test_salted_calls_of_a_busy_number_are_looked_up_by_several_tasks(spark):
    calls, requests = _busy_number(spark)
    salted = calls.withColumn("salt", salt_bucket("caller", "month"))
    assert _largest_share(spark, lambda: L.calls_lookup_salted(salted, requests)) < 0.6
