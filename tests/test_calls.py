"""Decoding, the keyed call table and the two reports on hand-made messages."""

from __future__ import annotations

import random

from dialtone.operators import calls as C
from dialtone.operators import decode as D
from dialtone.operators import reports as R
from tests.fixtures import EXPECTED_CALLS, EXPECTED_MONTHLY, EXPECTED_PAIRS, WIRE_LINES, messages_df


def _table(df):
    return {(r.caller, r.callee, r.calltime): (r.seq, r.duration_s) for r in df.collect()}


def test_rejects_and_reasons(spark):
    rejects = {r.seq: r.reason for r in D.rejected_messages(messages_df(spark)).collect()}
    assert rejects == {10: "missing_field", 11: "malformed", 12: "short_calltime"}


def test_rejects_plus_accepted_cover_every_seq(spark):
    msgs = messages_df(spark)
    accepted = {r.seq for r in D.accepted_messages(msgs).collect()}
    rejected = {r.seq for r in D.rejected_messages(msgs).collect()}
    assert accepted | rejected == {seq for seq, _ in WIRE_LINES}
    assert not accepted & rejected


def test_malformed_kinds(spark):
    # Made-up values of every malformed kind, then edge cases that are not malformed.
    lines = [(1, None), (2, ""), (3, "null"), (4, "[]"), (5, '"text"'), (6, "ping"), (7, "{'call1':'a'}"),
             (8, "{}"), (9, '{"call1":"a","call2":null,"calltime":"201801","duration":"1"}'),
             (10, '{"call1":1,"call2":2,"calltime":201801011200,"duration":5}')]
    got = {r.seq: r.reason for r in D.rejected_messages(messages_df(spark, lines, ())).collect()}
    assert got == {1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed",
                   6: "malformed", 7: "malformed", 8: "missing_field", 9: "missing_field"}
    calls = C.latest_calls(messages_df(spark, lines, ())).collect()
    assert [(c.caller, c.callee, c.calltime, c.duration) for c in calls] == [("1", "2", "201801011200", "5")]


def test_latest_message_wins(spark):
    assert _table(C.latest_calls(messages_df(spark))) == EXPECTED_CALLS


def test_upsert_is_idempotent_and_order_free(spark):
    lines = list(WIRE_LINES)
    random.Random(3).shuffle(lines)
    twice = lines + lines[:6]
    assert _table(C.latest_calls(messages_df(spark, twice, ()))) == EXPECTED_CALLS


def test_reports(spark):
    keys = C.call_keys(messages_df(spark))
    monthly = {(r.caller, r.month): r.sum_count for r in R.monthly_call_counts(keys).collect()}
    pairs = {(r.caller, r.callee): r.call_count for r in R.pair_call_counts(keys).collect()}
    assert monthly == EXPECTED_MONTHLY
    assert pairs == EXPECTED_PAIRS
    assert sum(monthly.values()) == sum(pairs.values()) == len(EXPECTED_CALLS)


def test_typed_calls_keep_bad_dates(spark):
    typed = D.typed_calls(C.latest_calls(messages_df(spark))).where("calltime = '20180230000000'").first()
    assert typed.call_ts is None and typed.month == "201802"


def test_top_callees_spread_is_exact(spark):
    keys = C.call_keys(messages_df(spark))
    narrow = R.top_callees_per_caller(keys, k=2, spread=1).collect()
    wide = R.top_callees_per_caller(keys, k=2, spread=64).collect()
    assert sorted(narrow) == sorted(wide)


def test_sessions_split_on_gap(spark):
    # Made-up calls of one caller: two bursts split by 31 minutes of quiet.
    lines = [(i, '{"call1":"1","call2":"%d","calltime":"%s","duration":"1"}' % (i, t))
             for i, t in enumerate(["20180101000000", "20180101002900", "20180101005800", "20180101012901",
                                    "20180101012901"], 1)]
    sessions = R.call_sessions(C.call_keys(messages_df(spark, lines, ()))).orderBy("session_start").collect()
    assert [s.calls for s in sessions] == [3, 2]
