"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from dialtone.llm import filter_audit


def _rows(n=160):
    rng = random.Random(3)
    texts = [None, "", "short text", "Aa " * 300, " ".join(f"w{k}" for k in range(250)), " ".join(f"W{k}" for k in range(250)),
             " ".join(f"w{k % 90}" for k in range(250)), "é\x1cé\tx " * 200, "a & b | c"]
    texts += [f"{t or ''} #{k}" for k, t in enumerate(texts)]
    rows = [(k if rng.random() > 0.05 else None, rng.choice(texts), rng.choice(["en", "en", "de", None])) for k in range(n)]
    # Repeated rows, and one id with two texts.
    return rows + rows[:5] + [(7, "another text", "en")]


def _step_by_step(rows, labels):
    """Every order applied literally, document by document."""
    firsts: dict[str, int] = {}
    for i, text, _ in rows:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, failed in (
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)), ("D", re.search(r"[#$%&*|]", text)),
            ("E", i is not None and firsts[text] < i)) if failed}
        parts[lang or ""].append((fails, *labels.get(i, (0, 0))))
    found = {}
    for part, docs in parts.items():
        removed_by = defaultdict(int)
        for order in permutations("ABCDE"):
            left, gone = docs, []
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                removed_by[name] += len(out)
                found[part, "".join(order), step] = [
                    len(left), len(out), sum(name in d[0] for d in gone), sum(d[0] == {name} for d in docs),
                    sum(d[1] == 1 for d in out), sum(d[2] == 1 for d in out)]
                gone += out
        for (p, order, step), figures in found.items():
            if p == part:
                figures.append(removed_by[order[step - 1]])
    return found


def test_figures_equal_filters_applied_one_by_one(spark):
    rows, labels = _rows(), {k: (k % 2, int(k % 5 == 0)) for k in range(0, 160, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("failed", F.lit("clash")).withColumn("good", F.lit(1))
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(0, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, table).collect()
    assert len(got) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == _step_by_step(rows, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).collect() == []
    one = spark.createDataFrame([(1, None, None)], docs.schema)
    rows = filter_audit.audit_filters(one, labels).collect()
    assert len(rows) == 600 and {r.part for r in rows} == {""} and all(r.good_lost == r.toxic_lost == 0 for r in rows)
