"""Property tests: scalar expressions against plain Python definitions on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialtone.functions.values import duration_seconds, java_string_hash, pad_duration

_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _duration(text):
    if text is None or not _INT.match(text):
        return None
    value = int(re.sub(r"\s", "", text))
    return value if -(2 ** 31) <= value < 2 ** 31 else None


def _java_hash(text):
    h = 0
    for ch in text:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


durations = st.one_of(
    st.none(),
    st.text(alphabet=" \t+-0123456789.xa", max_size=14),
    st.integers(min_value=-(2 ** 40), max_value=2 ** 40).map(str),
)
bmp_text = st.text(alphabet=st.characters(max_codepoint=0xFFFF, exclude_categories=("Cs",)), min_size=6, max_size=6)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(durations, min_size=50, max_size=200))
def test_duration_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", duration_seconds("t").alias("d")).collect()}
    assert got == {i: _duration(t) for i, t in enumerate(texts)}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bmp_text, min_size=50, max_size=200))
def test_java_hash_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.h for r in df.select("i", java_string_hash(F.col("t"), 6).alias("h")).collect()}
    assert got == {i: _java_hash(t) for i, t in enumerate(texts)}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)), min_size=20, max_size=100))
def test_padding_round_trips(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    rows = df.select("i", pad_duration("v").alias("p")).collect()
    for r in rows:
        v = values[r.i]
        if v is None:
            assert r.p is None
        else:
            assert int(r.p) == v and len(r.p.lstrip("-")) >= 4
