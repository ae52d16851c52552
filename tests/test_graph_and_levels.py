"""Graph cores, the spread of news and steady stretches against plain searches."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

from dialtone.operators import graph as G
from dialtone.operators import levels as L


def _peeled(edges):
    left = {}
    for a, b in edges:
        left.setdefault(a, set()).add(b)
        left.setdefault(b, set()).add(a)
    core, k = {}, 0
    while left:
        tel = min(left, key=lambda t: len(left[t]))
        k = max(k, len(left[tel]))
        core[tel] = k
        for other in left.pop(tel):
            left[other].discard(tel)
    return core


def test_cores_equal_peeling(spark):
    rng = random.Random(5)
    edges = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(150)}
    edges |= set(itertools.combinations(range(100, 108), 2)) | {(k, 200) for k in range(60)} | {(k, k + 1) for k in range(300, 330)}
    rows = [(f"n{a}", f"n{b}") for a, b in edges]
    got = {r.tel: r.core for r in G.core_numbers(spark.createDataFrame(rows, "a string, b string")).collect()}
    assert got == _peeled(rows)
    assert G.core_numbers(spark.createDataFrame([], "a string, b string")).count() == 0


def _spread(calls, sources):
    known = dict(sources)
    for at, group in itertools.groupby(sorted(calls, key=lambda c: c[2]), key=lambda c: c[2]):
        heard = [t for a, b, _ in group for s, t in ((a, b), (b, a)) if s != t and s in known and known[s] < at]
        for tel in heard:
            known[tel] = min(known.get(tel, at), at)
    return known


def test_news_passes_only_forward_in_time(spark):
    rng = random.Random(6)
    start = dt.datetime(2018, 1, 1)
    calls = [(f"n{rng.randrange(80)}", f"n{rng.randrange(80)}", start + dt.timedelta(hours=rng.randrange(200))) for _ in range(150)]
    sources = {"n1": start + dt.timedelta(hours=20), "n2": start, "alone": start}
    got = G.news_times(
        spark.createDataFrame(calls, "caller string, callee string, call_ts timestamp_ntz"),
        spark.createDataFrame(list(sources.items()), "tel string, known_from timestamp_ntz")).collect()
    assert {r.tel: r.known_from for r in got} == _spread(calls, sources)
    assert {r.tel for r in got if r.source} == set(sources)
    assert len(got) > 10


def _best_by_trying_all(counts):
    n, found = len(counts), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [0, *cuts, n]
            parts = [counts[a:b] for a, b in zip(ends, ends[1:])]
            if k and min(map(len, parts)) < L.SHORTEST:
                continue
            spread = sum((c - Fraction(sum(p), len(p))) ** 2 for p in parts for c in p)
            found.append((spread + L.CUT_COST * k * Fraction(sum(counts), n), k, cuts))
    ends = [0, *min(found)[2], n]
    return list(zip(ends, ends[1:]))


def test_stretches_equal_trying_all_cuts():
    rng = random.Random(7)
    for _ in range(150):
        n = rng.randrange(1, 12)
        counts = [rng.choice((0, 1, 30, 31, 60)) if rng.random() < 0.3 else 30 * (k // 4 % 2) for k in range(n)]
        assert L.steady_stretches(counts) == _best_by_trying_all(counts)
    assert L.steady_stretches([0] * 6 + [60] * 6) == [(0, 6), (6, 12)]


def test_levels_leave_out_the_first_and_last_month(spark):
    rows = [("a", f"2018{m:02d}", 2 if m < 7 else 90) for m in range(1, 13)] + [("b", "201805", 5), ("c", "201801", 9), ("d", "201899", 1)]
    got = L.volume_levels(spark.createDataFrame(rows, "caller string, month string, sum_count long")).collect()
    assert sorted(map(tuple, got)) == [("a", "201802", "201806", 2.0), ("a", "201807", "201811", 90.0), ("b", "201802", "201811", 0.5)]
    for few in ([], rows[:1], rows[:2]):
        assert L.volume_levels(spark.createDataFrame(few, "caller string, month string, sum_count long")).count() == 0
