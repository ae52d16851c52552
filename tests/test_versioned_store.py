"""The salted table kept current folder by folder, and the index of received calls."""

from __future__ import annotations

import os
import random

from dialtone.operators import calls as C
from dialtone.operators import lookup as L
from dialtone.operators import store as T
from dialtone.operators import versioned as V
from dialtone.operators.decode import accepted_messages
from dialtone.sources.tables import REQUESTS
from tests.fixtures import EXPECTED_CALLS, WIRE_LINES, messages_df


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def _rows(df):
    return {(r.caller, r.callee, r.calltime): (r.seq, r.duration_s) for r in df.collect()}


def test_only_changed_folders_are_written_and_old_versions_stay(spark, tmp_out):
    root = f"{tmp_out}/table"
    first = V.add_messages(spark, root, accepted_messages(messages_df(spark, WIRE_LINES[:4], ())))
    old, files = _rows(V.read_versioned(spark, root)), _files(root)
    reader = V.read_versioned(spark, root)
    # The correction (seq 5), the replay (seq 6), and calls of other months.
    second = V.add_messages(spark, root, accepted_messages(messages_df(spark, WIRE_LINES[4:], ())))
    assert second > first and _rows(V.read_versioned(spark, root)) == EXPECTED_CALLS
    assert _rows(V.read_versioned(spark, root, first)) == old == _rows(reader)
    now = _files(root)
    assert all(now[f] == t for f, t in files.items())
    folders = {(r.month, r.salt): r.folder_version for r in V.manifest(spark, root).collect()}
    written = {f.split("/month=")[1].rsplit("/", 1)[0] for f in now if f"version={second}/" in f and f.endswith("parquet")}
    assert written == {f"{m}/salt={s}" for (m, s), v in folders.items() if v == second}
    assert {v for v in folders.values()} <= {first, second}
    # Adding any of the messages again changes nothing.
    assert V.add_messages(spark, root, accepted_messages(messages_df(spark))) == second and _files(root) == now


def test_one_more_day_reads_and_writes_only_its_folders(spark, tmp_out):
    rng = random.Random(2)
    def message(seq, day):
        return seq, f'{{"call1":"1{rng.randint(1000, 1099)}","call2":"2","calltime":"2018{day}{rng.randint(100000, 235959)}","duration":"1"}}'
    months = [message(k, f"{1 + k % 9:02d}15") for k in range(900)]
    root = f"{tmp_out}/table"
    first = V.add_messages(spark, root, accepted_messages(messages_df(spark, months, ())))
    day = [message(1000 + k, "0520") for k in range(50)]
    V.add_messages(spark, root, accepted_messages(messages_df(spark, day, ())))
    changed = V.manifest(spark, root).where(f"folder_version != '{first}'").collect()
    assert {r.month for r in changed} == {"201805"}
    assert _rows(V.read_versioned(spark, root)) == _rows(C.latest_calls(messages_df(spark, months + day, ())))
    assert V.add_messages(spark, f"{tmp_out}/none", accepted_messages(messages_df(spark, [], ()))) is None
    assert V.read_versioned(spark, f"{tmp_out}/none").count() == 0


def test_received_calls_are_answered_from_the_folders_of_the_index(spark, tmp_out):
    calls = C.latest_calls(messages_df(spark))
    T.write_received_index(calls, f"{tmp_out}/index")
    requests = spark.createDataFrame(
        [(1, "13800000002", "201801", "20180299"), (2, "13800000001", "201812", "201901"), (3, None, "201801", "201801"), (4, "13800000001", "201803", "201801")], REQUESTS)
    got = L.received_lookup(T.read_received_index(spark, f"{tmp_out}/index"), requests)
    spans = {1: ("13800000002", "201801", "201802"), 2: ("13800000001", "201812", "201901")}
    want = sorted((i, *key, d) for i, (tel, low, high) in spans.items() for key, (_, d) in EXPECTED_CALLS.items() if key[1] == tel and low <= key[2][:6] <= high)
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(want, key=str)
    read = {os.path.dirname(f) for f in got.inputFiles()}
    assert all("/month=" in f and "/salt=" in f for f in read)
