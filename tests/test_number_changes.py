"""Changed numbers against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from dialtone.operators import number_changes as M

START = dt.datetime(2018, 1, 1)


def _log():
    """Made-up calls: 150 numbers with friends of their own who all call one service, and twelve that get a new number."""
    rng = random.Random(11)
    calls = []

    def call(caller, callees, low, high, n):
        for _ in range(n):
            at = START + dt.timedelta(days=low, seconds=rng.randrange((high - low) * M.DAY))
            calls.append((caller, rng.choice(callees), at.strftime("%Y%m%d%H%M%S")))

    for k in range(150):
        friends = [f"f{rng.randrange(400)}" for _ in range(8)] + ["service"]
        if k < 12:
            moved = 100 + 12 * k
            call(f"n{k}", friends, 0, moved, 60)
            call(f"new{k}", friends[rng.randrange(3):] + ["f1"], moved, 365, 60)
        elif k < 40:
            call(f"n{k}", friends, 0, 150, 40)
        elif k < 70:
            call(f"n{k}", friends, 160, 365, 40)
        else:
            call(f"n{k}", friends, 0, 365, 60)
    return calls + [("n0", "n0", "20181231000000"), ("n0", "f1", "99990230000000"), ("n0", "f1", "2018")]


def _all_pairs(calls):
    contacts, times = {}, {}
    for caller, callee, text in calls:
        try:
            at = dt.datetime.strptime(text, "%Y%m%d%H%M%S")
        except ValueError:
            continue
        if caller != callee and len(text) == 14:
            contacts.setdefault(caller, set()).add(callee)
            times.setdefault(caller, []).append(at)
    known = {c: sum(c in x for x in contacts.values()) for x in contacts.values() for c in x}
    weight = {c: math.log((len(contacts) + 1) / n) for c, n in known.items()}
    start, end = min(map(min, times.values())), max(map(max, times.values()))
    found = {}
    for a in contacts:
        for b in contacts:
            gone, first = max(times[a]), min(times[b])
            shared, either = contacts[a] & contacts[b], contacts[a] | contacts[b]
            likeness = sum(weight[c] for c in shared) / sum(weight[c] for c in either)
            if (a != b and (end - gone).days >= M.QUIET_DAYS and (first - start).days >= M.QUIET_DAYS
                    and -M.OVERLAP_DAYS <= (first - gone) / dt.timedelta(days=1) <= M.GAP_DAYS and len(shared) >= M.SHARED_CONTACTS
                    and any(known[c] <= M.FEW for c in shared) and likeness >= M.LIKENESS):
                found[a, b] = likeness
    return found


def test_changed_numbers_equal_a_comparison_of_all_pairs(spark):
    calls = _log()
    got = M.number_changes(spark.createDataFrame(calls, "caller string, callee string, calltime string").distinct()).collect()
    want = _all_pairs(calls)
    assert {(r.old_tel, r.new_tel) for r in got} == set(want)
    assert all(r.likeness == pytest.approx(want[r.old_tel, r.new_tel]) for r in got)
    assert {(f"n{k}", f"new{k}") for k in range(12)} <= set(want)


def test_a_contact_of_everybody_makes_no_pairs(spark):
    rows = [(f"o{k}", c, f"201801{1 + k % 28:02d}000000") for k in range(100) for c in ("service", "clock", "weather")]
    rows += [(f"n{k}", c, f"201802{15 + k % 10}000000") for k in range(100) for c in ("service", "clock", "weather")]
    rows += [("always", "x", f"2018{m:02d}01000000") for m in range(1, 13)] + [("early", "y", "20170901000000")]
    assert M.number_changes(spark.createDataFrame(rows, "caller string, callee string, calltime string")).count() == 0
    assert M.number_changes(spark.createDataFrame([], "caller string, callee string, calltime string")).count() == 0
