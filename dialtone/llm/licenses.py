"""License notices in documents, also where they are misspelt or mangled.

Each short notice may differ from the text by a few edits.  Cut into one piece
more than that, at least one piece must occur unchanged (the pigeonhole
principle), so one pass for all pieces finds every place worth a look.  There
the notice's own pattern, with its bound on errors, decides and gives the span.

Texts are compared as words: runs of digits, letters and non-ASCII characters,
A to Z in lower case, with one space between them.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that count only as written; their places are counted.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences of well-known licenses and of headers that refer to them; one edit in so many characters is forgiven.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "licensed under the terms of the mit license": "mit",
    "under the terms of the gnu general public license": "gpl",
    "licensed under the gnu general public license version 3": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
}
CHARACTERS_AN_EDIT = 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Bytes that are neither a digit, a lower-case letter nor part of a non-ASCII character become spaces.
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isdecimal() or ord("a") <= b <= ord("z") else 0x20 for b in range(256))


class Notice(NamedTuple):
    text: str
    label: str
    edits: int
    pattern: regex.Pattern


class Found(NamedTuple):
    label: str
    notice: str
    edits: int
    first_word: int
    n_words: int
    start: int
    end: int


@functools.cache
def _notices() -> tuple[list[Notice], ahocorasick.Automaton]:
    """All notices, and the automaton that finds their pieces."""
    notices = []
    for texts, forgiving in ((PHRASES, False), (NOTICES, True)):
        for text, label in texts.items():
            edits = len(text) // CHARACTERS_AN_EDIT if forgiving else 0
            body = f"(?:{regex.escape(text)}){{e<={edits}}}" if edits else regex.escape(text)
            notices.append(Notice(text, label, edits, regex.compile(f"(?e)(?<= )(?! ){body}(?<! )(?= )")))
    pieces: dict[str, list[tuple[int, int]]] = {}
    for k, notice in enumerate(notices):
        cuts = [len(notice.text) * j // (notice.edits + 1) for j in range(notice.edits + 2)]
        for low, high in zip(cuts, cuts[1:]):
            pieces.setdefault(notice.text[low:high], []).append((k, high))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return notices, automaton


def words_of(text: str | None) -> str:
    """A text's words between single spaces, with one at each end; a lone space if it has none."""
    words = b" ".join((text or "").encode().lower().translate(_TO_WORDS).split()).decode()
    return f" {words} " if words else " "


def notices_in(text: str | None) -> tuple[int, list[Found]]:
    """The number of words of a text and the notices in it, by place."""
    words = words_of(text)
    notices, automaton = _notices()
    # Where the whole notice could lie around each piece, overlapping places in one.
    windows: dict[int, list[list[int]]] = {}
    for end, places in automaton.iter(words):
        for k, within in places:
            notice = notices[k]
            start = end + 1 - within
            low, high = max(start - notice.edits, 1), start + len(notice.text) + notice.edits + 1
            known = windows.setdefault(k, [])
            # Pieces end in order, so windows start in order but for the length of a notice.
            while known and low <= known[-1][1]:
                low, high = min(low, known[-1][0]), max(high, known.pop()[1])
            known.append([low, high])
    matches = set()
    for k, places in windows.items():
        for low, high in places:
            for m in notices[k].pattern.finditer(words, low, min(high, len(words))):
                matches.add((m.start(), m.end(), k, sum(m.fuzzy_counts)))
    found, at, word = [], 0, 0
    for start, end, k, edits in sorted(matches):
        word += words.count(" ", at, start)
        at = start
        found.append((word - 1, words.count(" ", start, end) + 1, notices[k], edits))
    return words.count(" ") - 1, _with_offsets(text, found) if found else []


def _with_offsets(text: str, found: list[tuple[int, int, Notice, int]]) -> list[Found]:
    """The same notices with their places in the text as given."""
    wanted = {w for first, n, _, _ in found for w in (first, first + n - 1)}
    spans, last = {}, max(wanted)
    for k, m in enumerate(_WORD.finditer(_lowered(text))):
        if k in wanted:
            spans[k] = m.span()
        if k == last:
            break
    return [Found(notice.label, notice.text, edits, first, n, spans[first][0], spans[first + n - 1][1]) for first, n, notice, edits in found]


def _lowered(text: str) -> str:
    """A to Z in lower case, every character in its place."""
    return text.encode().lower().decode()


_SCHEMA = "n_words long, notices array<struct<label: string, notice: string, edits: int, first_word: long, n_words: long, start: long, end: long>>"


def _search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        found = [notices_in(t) for t in batch]
        yield pd.DataFrame({"n_words": [n for n, _ in found], "notices": [[f._asdict() for f in notices] for _, notices in found]})


def license_notices(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, notices`` for every row of ``doc_id, text``.

    Each notice has its ``label``, the text it resembles and by how many
    ``edits``, its place and length in words, and the code points from
    ``start`` to before ``end``.  A NULL or empty text has no words and no
    notices.  One row per input row; other columns are not read.
    """
    return docs.select("doc_id", F.pandas_udf(_search, _SCHEMA)("text").alias("s")).select("doc_id", "s.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of all documents, and where names of licenses stand as written.

    ``score`` is the likeness of the closest notice, 0 if there is none.
    """
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    named = F.filter("notices", lambda n: n["notice"].isin(*PHRASES))

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["notice"]))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda n: n["first_word"])).alias("last_word"),
        labels(named).alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))
