"""Credentials in texts: known shapes, and strings that a compressor finds new in a sensitive place.

Passwords and keys assigned to a telling name, cloud access keys and long
hexadecimal runs are found by pattern.  Other secrets have no fixed shape but
share a property: they resemble nothing around them.  Each long string of
letters and digits near a word such as ``auth`` or ``login`` is therefore
compressed with a dictionary of common identifiers and its surrounding text;
if it still costs nearly all of its bytes, it is reported as ``novel``.  So are
new strings that directly follow or precede a reported one, such as the other
lines of a key.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words near which an unfamiliar string is likely to be a secret.
SENSITIVE = ("password", "passwd", "secret", "token", "apikey", "api_key", "auth", "bearer", "credential", "private", "login", "pwd")
_SENSITIVE = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
#: A candidate mixes letters and digits and lies at most this many characters before or after the word.
NEAR = 60
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: What stands between the parts of one secret: line ends, quotes and the like.
_BETWEEN = re.compile(r"\W{0,40}")
#: The last line of a key in armour, which may be too short for a candidate.
_LAST_LINE = re.compile(r"(?:\\[rn]|\s)+([A-Za-z0-9+/=]+)(?=(?:\\[rn]|\s)+-----END)")
SURROUNDING = 2000
NOVEL_SHARE = 0.8
#: Longer candidates are compressed in pieces: in a long one the compressor would save bytes by its small alphabet alone.
PIECE = 40

#: Identifiers common in code and configuration, which no secret resembles.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 "
    "access_token api_key authorization authenticate bearer client_id client_secret config connection credentials "
    "database default description environment example example_key function hostname identifier import localhost "
    "login_required parameter password placeholder private_key production public_key request response return "
    "secret_key session_id settings string timestamp undefined username version your_api_key_here"
).encode()

_RESULT = "n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the known shapes, kinds numbered as in ``KINDS``."""
    lower = text.lower()
    found = []
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def marginal_share(candidate: str, before: str, after: str) -> float:
    """Bytes that the candidate adds, per byte of it, to a compressor that knows its surroundings."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + (after + before).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_dict_id=False).compress
    return (len(compress(candidate.encode())) - len(compress(b""))) / len(candidate)


def _is_novel(text: str, start: int, end: int) -> bool:
    """Whether a part of the text mixes letters and digits and resembles nothing around it."""
    part = text[start:end]
    if len(part) < 16 or not re.search("[0-9]", part) or not re.search("[A-Za-z]", part):
        return False
    pieces = -(-len(part) // PIECE)
    cuts = [start + len(part) * k // pieces for k in range(pieces + 1)]
    cost = sum((b - a) * marginal_share(text[a:b], text[max(0, a - SURROUNDING):a], text[end:end + SURROUNDING]) for a, b in zip(cuts, cuts[1:]))
    return cost >= NOVEL_SHARE * len(part)


def novel_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Incompressible strings near a sensitive word or next to a reported string that overlap no known shape."""
    words = [m.span() for m in _SENSITIVE.finditer(text)]
    if not words and all(kind == 2 for _, kind, _ in known):
        return []
    starts, ends = [w[0] for w in words], [w[1] for w in words]

    def near(start: int, end: int) -> bool:
        before, after = bisect_right(ends, start) - 1, bisect_left(starts, end)
        return (before >= 0 and start - ends[before] <= NEAR) or (after < len(words) and starts[after] - end <= NEAR)

    # Known shapes, overlapping ones together, and whether a secret may go on next to them; plain digests are often listed with names.
    shapes: list[tuple[int, int, bool]] = []
    for start, kind, end in sorted(known):
        goes_on = kind != 2 or near(start, end)
        if shapes and start < shapes[-1][1]:
            start, last, before = shapes.pop()
            end, goes_on = max(end, last), goes_on or before
        shapes.append((start, end, goes_on))
    shape_ends = [end for _, end, _ in shapes]

    places = [(start, end, True) for start, end, goes_on in shapes if goes_on]
    for m in _CANDIDATE.finditer(text):
        at = bisect_right(shape_ends, m.start())
        if at == len(shapes) or shapes[at][0] >= m.end():
            places.append((*m.span(), False))
    places.sort()

    found: dict[int, int] = {}
    tried: set[int] = set()

    def report(start: int, end: int) -> bool:
        if start not in tried and _is_novel(text, start, end):
            found[start] = end
        tried.add(start)
        return start in found

    last = None
    for start, end, shape in places:
        if shape or ((near(start, end) or (last is not None and _BETWEEN.fullmatch(text, last, start))) and report(start, end)):
            last = end
            continue
        # A word within the candidate makes the parts beside it candidates.
        inner = words[bisect_left(starts, start):bisect_right(ends, end)]
        for a, b in zip([w[1] for w in inner], [*(w[0] for w in inner[1:]), end]):
            if _is_novel(text, a, b):
                found[a], last = b, b
        if inner and _is_novel(text, start, inner[0][0]):
            found[start] = inner[0][0]
    first = None
    for start, end, shape in reversed(places):
        if shape or start in found or (first is not None and _BETWEEN.fullmatch(text, end, first) and report(start, end)):
            first = start
    for end in [*found.values(), *(end for _, end, shape in places if shape)]:
        tail = _LAST_LINE.match(text, end)
        if tail and tail.start(1) not in found:
            found[tail.start(1)] = tail.end(1)
    return [(start, 3, end) for start, end in found.items()]


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """All spans of a text in order of start, then kind."""
    if not text:
        return []
    known = base_spans(text)
    return sorted(known + novel_spans(text, known))


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every found span, overlapping ones together, replaced by ``mark``."""
    out, last = [], 0
    for start, _, end in find_spans(text):
        if start >= last:
            out += [text[last:start], mark]
        last = max(last, end)
    return "".join(out) + text[last:] if out else text


def _digest(text: str | None) -> tuple[int, int, int, int, str, str]:
    spans = find_spans(text)
    told = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
    base = ",".join(t for t, (_, kind, _) in zip(told, spans) if kind < 3)
    counts = [sum(kind == k for _, kind, _ in spans) for k in range(4)]
    return *counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(told)


def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([_digest(t) for t in batch], columns=[c.split()[0] for c in _RESULT.split(", ")])


def _redact_all(texts: pd.Series) -> pd.Series:
    return texts.map(redact, na_action="ignore")


def redacted(text: str = "text") -> Column:
    """The text column with all credentials replaced."""
    return F.pandas_udf(_redact_all, "string")(text)


def scan_credentials(docs: DataFrame) -> DataFrame:
    """Counts by kind and all spans (``kind:start:end`` in code points) for each row of ``doc_id, text``.

    A NULL or empty text has none.  One row per input row.
    """
    return docs.select("doc_id", F.pandas_udf(_scan, _RESULT)("text").alias("s")).select("doc_id", "s.*")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of all documents."""
    return scan_credentials(spark.read.parquet(f"{data_dir}/documents.parquet"))
