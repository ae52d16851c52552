"""Steps that large logs would make dear are planned once and away from Spark's driver."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from dialtone.functions.values import call_timestamp, epoch_seconds_utc
from dialtone.functions.wire import parse_wire
from dialtone.operators import calls as C
from dialtone.operators import graph as G
from dialtone.operators import insights as I
from dialtone.plans import graph
from tests.fixtures import messages_df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_segments_are_predicted_from_stored_features(spark):
    found = I.behavior_clusters(C.latest_calls(messages_df(spark)), k=2)
    assert "Aggregate" not in _plan(found)


def test_pagerank_rounds_broadcast_no_ranks(spark, monkeypatch):
    plans, write = [], G.materialize
    monkeypatch.setattr(G, "materialize", lambda s, df, purpose: plans.append(_plan(df)) or write(s, df, purpose))
    pairs = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1)], "caller string, callee string, call_count long")
    G.pagerank(spark, G.nodes_of(pairs), pairs)
    rounds = [p for p in plans if "inflow" in p]
    assert rounds and not any("BroadcastHashJoin" in p for p in rounds)


def test_seconds_of_a_call_time_are_read_once(spark):
    df = spark.createDataFrame([("19691231235959",), ("20180101000001",), ("20180230000000",)], "t string")
    at = df.select(epoch_seconds_utc(call_timestamp("t")).alias("at"))
    assert [r["at"] for r in at.collect()] == [-1, 1514764801, None]
    assert at._jdf.queryExecution().optimizedPlan().toString().count("make_timestamp") <= 1


def test_plain_messages_parse_as_any_other_json(spark):
    # Made-up messages; the second column holds the same message with a space, which the producer never writes.
    plain = ['{"call1":"%s","call2":"b","calltime":"201801","duration":""}' % v for v in ("a", "", " ", "é全", "a]b", "},{", "\\u0041", '\\"', "a\tb", "a\nb")]
    df = spark.createDataFrame([(v, " " + v) for v in plain] + [(v + "\n", " " + v + "\n") for v in plain[:2]], "v string, spaced string")
    rows = df.select(parse_wire("v").alias("p"), parse_wire("spaced").alias("q"), F.col("v")).collect()
    assert all(r.p == r.q for r in rows), [r for r in rows if r.p != r.q]


def test_late_rounds_of_cores_follow_only_numbers_that_fell(spark, monkeypatch):
    written, write = [], G.materialize
    monkeypatch.setattr(G, "materialize", lambda s, df, purpose: written.append((purpose, write(s, df, purpose))) or written[-1][1])
    ring = [(f"r{k:03}", f"r{(k + 1) % 400:03}") for k in range(400)]
    chain = [(f"c{k:02}", f"c{k + 1:02}") for k in range(10)]
    got = {r.tel: r.core for r in G.core_numbers(spark.createDataFrame(ring + chain, "a string, b string")).collect()}
    assert got == {a: 2 for a, _ in ring} | {f"c{k:02}": 1 for k in range(11)}
    followed = [df.count() for purpose, df in written if purpose == "cores/let_down"]
    assert followed and max(followed) <= 4


def test_lists_of_contacts_travel_as_short_ids(spark, monkeypatch):
    lists, write = [], G.materialize
    monkeypatch.setattr(G, "materialize", lambda s, df, purpose: lists.append(df.schema) or write(s, df, purpose))
    pairs = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1)], "caller string, callee string, call_count long")
    assert {r.community for r in G.communities(spark, G.nodes_of(pairs), pairs).collect()} == {"a"}
    kinds = {f.dataType.elementType.typeName() for schema in lists for f in schema if f.dataType.typeName() == "array"}
    assert kinds == {"long"}


def test_triangles_do_not_tell_the_calls_of_a_pair_apart(spark, small_dir, monkeypatch):
    plans, write = [], G.materialize
    for module in (G, graph):
        monkeypatch.setattr(module, "materialize", lambda s, df, purpose: plans.append(_plan(df)) or write(s, df, purpose))
    graph.triangle_counts(spark, small_dir)
    assert any("call_messages" in p for p in plans)
    assert not any(re.search(r"Aggregate\(keys=\[[^\]]*calltime", p) for p in plans)
