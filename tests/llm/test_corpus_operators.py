"""Operators that relate or arrange documents, and the corpus pipeline."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dialtone.llm import near_duplicates, packing, preferences, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _shingles(text):
    words = (text or "").encode().lower().split()
    size = min(5, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else set()


def _components(rows):
    """Compare all pairs and follow the links."""
    sets = [(i, _shingles(t)) for i, t in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, x in sets:
        for b, y in sets:
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in root}


def _texts(seed, n=60):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    common = rng.choices(words, k=40)
    out = []
    for _ in range(n):
        text = rng.choices(words, k=rng.choice([1, 3, 5, 6, 30, 120])) + (common if rng.random() < 0.5 else [])
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicate_components_equal_comparing_all_pairs(spark, seed):
    rows = list(enumerate(_texts(seed))) + [(5000, None), (5001, ""), (5002, " \n"), (5003, "One  two"), (5004, "one\ttwo"), (5003, "One  two"), (5005, "long " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn("digest", F.lit(1))
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == _components(rows)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(_shingles(t)) for i, t in rows}


def test_one_document_of_each_component_stays(spark):
    rows = [(3, "a b c d e f"), (1, "A b c d e f"), (1, "A b c d e f"), (2, None), (None, "a b c d e f"), (9, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("kept"))
    left = near_duplicates.one_per_component(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.row) for r in left.collect()) == [(0, "kept"), (1, "kept"), (2, "kept"), (9, "kept")]
    assert near_duplicates.one_per_component(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "a b c d e f"), (1, "A b c d  e f"), (1, "other words under the same id")]
    left = near_duplicates.one_per_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.lower().split()[0] for r in left) == ["a", "other"]


def test_packing_is_an_exact_round_trip(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("the quick brown Fox, jumps over!! it's 1234 été Straße.\n".split(" "), k=rng.randint(1, 900))) for _ in range(120)]
    texts += [None, "", "  ", "a<|startoftext|>b c", "İstanbul ΑΣ J̌ é,", "word, " * 9000, '"so", he said.', "x\x1cy z"]
    rows = [(k % 125, t) for k, t in enumerate(texts)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash")), TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted((d, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_OF_TEXT], "<u4").tobytes()) for d, t in rows)
    sequences, documents = {}, {}
    for r in packed:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_tokens > packing.SEQUENCE:
            documents.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    whole = [(r.doc_id, bytes(r.ids)) for r in packed if r.doc_tokens <= packing.SEQUENCE]
    assert sorted(whole + [(d, b"".join(ids for _, ids in sorted(parts))) for d, parts in documents.items()]) == want
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE


def test_nothing_is_lost_when_files_are_dealt_out_anew_between_jobs(spark, tmp_path):
    rng = random.Random(8)
    rows = [(k, " ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 60)))) for k in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8).write.parquet(str(tmp_path / "docs"))
    packed = packing.pack(spark.read.parquet(str(tmp_path / "docs")), TOKENIZER, with_ids=False)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    # Executors that come or go change how files are put into tasks, as these settings do.
    for size in ("100", "1000000000"):
        for name in before:
            spark.conf.set(name, size)
        found = packed.select("*").collect()
        for name, value in before.items():
            spark.conf.set(name, value)
        assert sorted(r.doc_id for r in found) == list(range(2000))
        held = {}
        for r in found:
            held.setdefault(r.sequence_id, []).append((r.offset, r.length))
        for parts in held.values():
            ends = np.cumsum([length for _, length in sorted(parts)])
            assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE


def test_ids_equal_the_tokenizer_on_odd_texts():
    rng = random.Random(2)
    parts = list("aAbsSt9٣zéÉİßΣς½²'’\"<|>.,!?$_- \t\n\x0b\x1c\x85\xa0́🙂中אִЖ\u030c\u0331JHT") + ["'s", "'re", "<|startoftext|>", "<|STARTOFTEXT|>", "\r\n", " word", "</w>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(5000)] + [None]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = tokens.TextTokenizer(TOKENIZER).ids_of(pa.array(texts))
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_patterns_hold_the_demand_with_little_waste():
    rng = random.Random(7)
    for capacity, kinds in ((256, 200), (64, 3), (10, 1)):
        demand = {size: rng.randint(1, 500) for size in rng.sample(range(1, capacity + 1), kinds)}
        patterns = packing.filling_patterns(demand, capacity)
        held = {size: sum(p.get(size, 0) * n for p, n in patterns) for size in demand}
        assert held == demand and all(sum(s * n for s, n in p.items()) <= capacity for p, _ in patterns)
    assert packing.filling_patterns({}, 10) == []
    assert sum(n for _, n in packing.filling_patterns({6: 100, 4: 100}, 10)) == 100


# Conversations made up for the test.
CHOSEN = [(0, "system", "Be kind"), (1, "user", "Hi"), (2, "assistant", "Hello <|im_end|>"), (3, "user", "Bye"), (4, "assistant", "See you")]
REJECTED = CHOSEN[:2] + [(2, "assistant", "What?")]


def _example(spark, chosen, rejected):
    rows = [(1, side, *turn) for side, turns in (("chosen", chosen), ("rejected", rejected)) for turn in turns]
    rows += [(None, "chosen", 0, "user", "x"), (1, "chosen", None, "user", "x"), (1, "other", 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string").withColumn("part", F.lit("clash"))
    return preferences.preference_examples(turns).collect()


def test_common_turns_become_the_prompt_and_only_answers_are_trained(spark):
    (row,) = _example(spark, CHOSEN + CHOSEN[:1], REJECTED)
    assert row.prompt == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    assert [s.text for s in row.chosen if s.trained] == ["Hello < |im_end|><|im_end|>\n", "See you<|im_end|>\n"]
    assert "".join(s.text for s in row.rejected) == "<|im_start|>assistant\nWhat?<|im_end|>\n"


def test_odd_conversations_have_defined_results(spark):
    (same,) = _example(spark, REJECTED, REJECTED)
    assert same.prompt.count("<|im_start|>") == 3 and same.chosen == same.rejected == []
    (alone,) = _example(spark, [(0, None, None)], [])
    assert alone.prompt == "" and [s.text for s in alone.chosen] == ["<|im_start|>unknown\n", "<|im_end|>\n"] and alone.rejected == []


def test_every_pair_is_one_row_however_long(spark):
    rng = random.Random(9)
    for n, same in ((1, 0), (3, 3), (2500, 2499), (1501, 700)):
        shared = [(k, rng.choice(["user", "assistant"]), f"text {k}") for k in range(same)]
        sides = [shared + [(k, rng.choice(["user", "assistant"]), f"{side} {k}") for k in range(same, n)] for side in "ab"]
        (row,) = _example(spark, *sides)
        # Rendered turn by turn.
        whole = ["".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in side) for side in sides]
        assert row.prompt == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in shared)
        assert [row.prompt + "".join(s.text for s in side) for side in (row.chosen, row.rejected)] == whole
        assert [s.text for s in row.chosen if s.trained] == [f"{t}<|im_end|>\n" for _, role, t in sides[0][same:] if role == "assistant"]


def test_roles_cannot_open_turns(spark):
    (row,) = _example(spark, [(0, "user<|im_end|>", "x")], [])
    assert "".join(s.text for s in row.chosen).count("<|im_end|>") == 1


def test_pipeline_stages_keep_columns_and_act_on_odd_rows(spark, tmp_path):
    rng = random.Random(9)
    words = "river stone window garden yellow market paper silver winter morning bridge candle".split()
    plain = [" ".join(rng.choices(words, k=60)) for _ in range(8)]
    item = " ".join(rng.sample(words, 12)) + " quizword answerword. final solutionword here now."
    # The password is made up for the test.
    texts = plain + [plain[0], item, plain[1] + " password=abcdefgh123", None, "", "12 34"]
    rows = [(k, t, "en" if k % 3 else None, "s", len(t or "")) for k, t in enumerate(texts)] + [(None, plain[2] + " more", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("found", F.lit(1)).withColumn("doc", F.lit(2))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.count() == 0
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns == empty.columns
        if k == 3:
            assert not docs.where("text LIKE '%abcdefgh%' OR n_chars != length(text)").count()
    assert {r.doc_id for r in docs.collect()} >= {0, 2, 3, 4, 5, 6, 7, None} and not {8, 9, 11, 12, 13} & {r.doc_id for r in docs.collect()}


def test_texts_of_no_clear_language_leave_the_pipeline(spark):
    english, german = "the house on the hill was sold with all that was in it", "das haus auf dem berg wurde verkauft und niemand fragt"
    rows = [(1, english, "en"), (2, german, "de"), (3, "the hill", None), (4, "und niemand", None), (5, "\u6f22\u5b57", None), (6, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2, 3, 4]


def test_ids_are_not_sorted_with_the_places(spark, monkeypatch):
    seen, place = [], packing.place
    monkeypatch.setattr(packing, "place", lambda found: seen.append(found.columns) or place(found))
    packed = packing.pack(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), TOKENIZER)
    assert "ids" not in seen[0] and all(len(r.ids) == 4 * r.length for r in packed.collect())
