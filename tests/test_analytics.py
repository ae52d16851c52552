"""Sketch error bounds, graph algorithms and caller analytics against brute-force answers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtone.operators import calls as C
from dialtone.operators import graph as G
from dialtone.operators import insights as I
from dialtone.operators import reports as R
from dialtone.operators import sketches as S
from dialtone.operators.decode import accepted_messages
from dialtone.sources.tables import read_messages


@pytest.fixture(scope="module")
def keys(spark, data_root):
    return C.call_keys(read_messages(spark, f"{data_root}/sf0.01")).cache()


@pytest.fixture(scope="module")
def latest(spark, data_root):
    return C.latest_calls(read_messages(spark, f"{data_root}/sf0.01")).cache()


def test_approx_distinct_callees_within_bounds(spark, data_root, keys):
    est = {r.caller: r.callees_est for r in S.approx_distinct_callees(accepted_messages(read_messages(spark, f"{data_root}/sf0.01"))).collect()}
    exact = {r.caller: r.n for r in keys.groupBy("caller").agg(F.countDistinct("callee").alias("n")).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    assert close >= 0.99 * len(exact) and min(est.values()) >= 1


def test_approx_monthly_active_callers_within_bounds(keys):
    got = S.approx_monthly_active_callers(keys).collect()
    exact = {r.month: (r.callers, r.calls) for r in keys.groupBy(F.substring("calltime", 1, 6).alias("month")).agg(
        F.countDistinct("caller").alias("callers"), F.count(F.lit(1)).alias("calls")).collect()}
    for r in got:
        assert abs(r.callers_est - exact[r.month][0]) <= 0.02 * exact[r.month][0]
        assert r.calls == exact[r.month][1]


def test_approx_quantiles_rank_error(latest):
    got = S.approx_duration_quantiles(latest).collect()
    for row in got:
        values = np.sort(np.array([r.duration_s for r in latest.where(F.substring("calltime", 1, 6) == row.month)
                                   .where(F.col("duration_s").isNotNull()).select("duration_s").collect()]))
        n = len(values)
        assert row.calls == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_callers_are_the_heaviest(keys):
    top = S.top_callers(keys, 10).collect()
    counts = sorted((r["count"] for r in keys.groupBy("caller").count().collect()), reverse=True)
    assert [r.calls_est for r in top] == counts[:10]


def _pairs_and_nodes(keys):
    pairs = R.pair_call_counts(keys)
    return pairs, G.nodes_of(keys)


def test_pagerank_matches_linear_solve(spark, keys):
    pairs, nodes = _pairs_and_nodes(keys)
    got = {r.tel: r.rank for r in G.pagerank(spark, nodes, pairs).collect()}
    names = sorted(got)
    ix = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for p in pairs.collect():
        if p.caller != p.callee:
            w[ix[p.caller], ix[p.callee]] += p.call_count
    out = w.sum(1)
    trans = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    n = len(names)
    a = np.eye(n) - 0.85 * (trans.T + np.outer(np.ones(n), (out == 0).astype(float)) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[t] - exact[ix[t]]) / exact[ix[t]] for t in names) < 1e-4


def test_components_match_union_find(spark, keys):
    pairs, nodes = _pairs_and_nodes(keys)
    got = {r.tel: r.component for r in G.connected_components(spark, nodes, G.undirected_edges(pairs)).collect()}
    parent = {t: t for t in got}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs.collect():
        ra, rb = find(p.caller), find(p.callee)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for t in got:
        members.setdefault(find(t), []).append(t)
    want = {t: min(ms) for ms in members.values() for t in ms}
    assert got == want


def test_long_chains_and_odd_links_fold_onto_the_smallest_node(spark):
    ids = list(range(2000))
    random.Random(1).shuffle(ids)
    links = list(zip(ids, ids[1:])) + [(5001, 5000), (5000, 5001), (None, 3), (7000, 7000)]
    got = {r.node: r.component for r in G.component_links(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(1, 2000)} | {5001: 5000}


def test_communities_are_pairs_stars_and_dense_groups(spark):
    groups = [("a1", "a2", "a3", "a4"), ("b1", "b2", "b3", "b4")]
    calls = [(x, y, 1) for g in groups for x in g for y in g if x < y] + [("a4", "b1", 1)]
    calls += [("p", "q", 3), ("q", "p", 1)] + [("hub", f"leaf{k}", 1) for k in range(5)] + [("own", "own", 9)]
    pairs = spark.createDataFrame(calls, "caller string, callee string, call_count long")
    got = {r.tel: r.community for r in G.communities(spark, G.nodes_of(pairs), pairs).collect()}
    assert got == {x: g[0] for g in groups for x in g} | {"p": "p", "q": "p", "hub": "hub", "own": "own"} | {f"leaf{k}": "hub" for k in range(5)}


def test_forecast_matches_least_squares(keys):
    got = {r.caller: r for r in I.volume_forecast(keys).collect()}
    monthly = R.monthly_call_counts(keys).where(F.col("month").rlike("^[0-9]{4}(0[1-9]|1[0-2])$")).collect()

    def idx(month: str) -> int:
        return int(month[:4]) * 12 + int(month[4:]) - 1

    last = max(idx(r.month) for r in monthly)
    series = {}
    for r in monthly:
        series.setdefault(r.caller, {})[idx(r.month)] = r.sum_count
    for caller, by_month in list(series.items())[:50]:
        xs = np.arange(min(by_month), last + 1)
        ys = np.array([by_month.get(x, 0) for x in xs], dtype=float)
        if len(xs) > 1:
            slope, intercept = np.polyfit(xs - xs[0], ys, 1)
            expected = max(intercept + slope * len(xs), 0.0)
        else:
            expected = ys[0]
        assert got[caller].forecast_calls == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_clusters_and_scores_cover_every_caller(latest):
    callers = {r.caller for r in latest.select("caller").distinct().collect()}
    segments = I.behavior_clusters(latest, k=4).collect()
    assert {r.caller for r in segments} == callers and {r.segment for r in segments} <= {0, 1, 2, 3}
    scores = I.nuisance_scores(latest).collect()
    assert {r.tel for r in scores} == callers and all(r.score >= 0 for r in scores)


def test_nuisance_scores_match_a_direct_computation(spark, small_dir):
    calls = C.latest_calls(read_messages(spark, small_dir))
    pdf = calls.select("caller", "callee", "duration_s").toPandas()
    pairs = set(zip(pdf.caller, pdf.callee))
    expected = {}
    for caller, group in pdf.groupby("caller"):
        partners = set(group.callee)
        timed = group.duration_s.dropna()
        short = float((timed < 30).mean()) if len(timed) else 0.0
        back = sum(1 for p in partners if p != caller and (p, caller) in pairs) / len(partners)
        repeat = len(group) / len(partners)
        expected[caller] = np.log1p(len(partners)) * short * (1 - back) / repeat
    got = {r.tel: r.score for r in I.nuisance_scores(calls).collect()}
    assert got.keys() == expected.keys()
    for tel, score in expected.items():
        assert got[tel] == pytest.approx(score, rel=1e-9, abs=1e-12)
