"""Pairs that call on a schedule are found, and pairs that call at random are not."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from dialtone.operators import schedules as S

START = dt.datetime(2018, 1, 1)


def _keys(spark, calls):
    rows = [(a, b, (START + dt.timedelta(seconds=int(at))).strftime("%Y%m%d%H%M%S")) for a, b, at in calls]
    return spark.createDataFrame(rows, "caller string, callee string, calltime string")


def test_gaps_equal_those_of_sorted_calls(spark):
    rng = random.Random(3)
    calls = [(f"a{rng.randrange(4)}", "b", rng.randrange(0, 12 * S.DAY, 600)) for _ in range(300)] + [("once", "b", 5)]
    expected = Counter()
    for caller in {c[0] for c in calls}:
        times = sorted({at for a, _, at in calls if a == caller})
        expected.update((caller, "b", later - earlier) for earlier, later in zip(times, times[1:]))
    got = S.call_gaps(spark.createDataFrame(calls, "caller string, callee string, at long")).collect()
    assert {(r.caller, r.callee, r.gap_s): r.times for r in got} == expected


def test_schedules_are_found_and_random_calls_are_not(spark):
    rng = random.Random(4)
    hourly = [("alarm", "centre", k * 3600 + rng.randrange(-60, 60) + 100) for k in range(200)]
    # Every other week this daily call is missed, and someone calls by hand now and then.
    daily = [("meter", "centre", k * S.DAY + 7200) for k in range(90) if k // 7 % 2 == 0] + [("meter", "centre", rng.randrange(90 * S.DAY)) for _ in range(5)]
    people = [(f"p{rng.randrange(60)}", f"q{rng.randrange(3)}", rng.randrange(90 * S.DAY)) for _ in range(6000)]
    few = [("x", "y", 0), ("x", "y", 600), ("x", "y", 1200)]
    got = {r.caller: r for r in S.scheduled_pairs(_keys(spark, hourly + daily + people + few)).collect()}
    assert set(got) == {"alarm", "meter"}
    assert abs(got["alarm"].period_s - 3600) < 30 and got["alarm"].calls == 200 and got["alarm"].regular_share > 0.9
    assert got["meter"].period_s == S.DAY and got["meter"].log10_chance < -6


def test_unreadable_times_repeats_and_no_calls(spark):
    odd = spark.createDataFrame([("a", "b", t) for t in ("20180230000000", "201801", None, "20180101000000", "20180101000000")],
                                "caller string, callee string, calltime string")
    assert S.scheduled_pairs(odd).count() == 0
    assert S.scheduled_pairs(odd.limit(0)).count() == 0
