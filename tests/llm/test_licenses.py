"""License notices against an edit-distance search and a plain search for names."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from dialtone.llm import licenses


def _plain_places(text):
    """Where the words of the names stand one after the other."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), sorted((k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                              if words[k:k + len(phrase.split())] == phrase.split())


def test_names_are_found_exactly_where_their_words_stand():
    rng = random.Random(1)
    pieces = ["MIT", "License", "mit license", "cc", "BY", "cc-by", "gnu general", "public", "GNU General\nPublic License", "apache", "é", "İx", ".", "{", "K", "x1"]
    for text in [None, "", "...", "MIT License " * 3000, *(
            "".join(rng.choice(pieces) + rng.choice([" ", "-", "", "\x1c"]) for _ in range(rng.randint(1, 60))) for _ in range(400))]:
        n, found = licenses.notices_in(text)
        assert (n, sorted((f.first_word, f.label) for f in found if f.notice in licenses.PHRASES)) == _plain_places(text)


def _edited(text, edits, rng):
    """Change, drop or add letters inside words."""
    letters = list(text)
    for place in rng.sample([k for k in range(1, len(text) - 1) if text[k - 1:k + 2].isalpha()], edits):
        kind = rng.randrange(3)
        letters[place] = "q" if kind == 0 else "" if kind == 1 else letters[place] + "q"
    return "".join(letters)


@pytest.mark.parametrize("notice", licenses.NOTICES)
def test_notices_are_found_with_as_many_edits_as_they_forgive(notice):
    rng = random.Random(notice)
    allowed = len(notice) // licenses.CHARACTERS_AN_EDIT
    for edits in range(allowed + 1):
        for _ in range(10):
            text = f"Some words, before: {_edited(notice, edits, rng)}. Words after it"
            found = [f for f in licenses.notices_in(text)[1] if f.notice == notice]
            assert [f.edits <= edits for f in found] == [True], text
            assert text[found[0].start:found[0].end] == text[20:-16]


def test_other_texts_have_no_notice():
    for text in ("the public may licence a dog", "we submit licenses to the army", "apaches by the gnu", "permission is granted"):
        assert licenses.notices_in(text)[1] == []


def test_spans_lie_in_the_text_as_given():
    text = "İİ Released\tunder the  M.I.T. or THE MIT-License"
    for f in licenses.notices_in(text)[1]:
        assert text[f.start:f.end] == "MIT-License"
    assert len(licenses.notices_in(text)[1]) == 1


def test_table(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "mit license"), (3, "Released under the MIT Licence. cc by cc by"), (3, "x"), (4, "word " * 200_000 + "apache license")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("notices", F.lit("clash"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.n_words): r[2:] for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    nothing = (0, None, None, "", "", 0.0)
    assert got == {
        (1, 0): nothing, (2, 0): nothing, (3, 1): nothing, (None, 2): (1, 0, 0, "mit", "mit", 1.0),
        (3, 9): (2, 5, 7, "cc-by", "cc-by,mit", 1.0), (4, 200_002): (1, 200_000, 200_000, "apache", "apache", 1.0)}
    assert licenses.license_notices(docs.limit(0)).collect() == []
