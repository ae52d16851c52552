"""Scalar expressions: durations, call times, padding, the JVM string hash and salts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dialtone.functions.values import (
    call_timestamp,
    duration_seconds,
    epoch_seconds_utc,
    java_string_hash,
    pad_duration,
    salt_bucket,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("0123", 123), (" 045", 45), ("-005", -5), ("+7", 7), ("12345", 12345), ("abcd", None), ("", None),
     ("12.5", None), ("0x1F", None), ("99999999999", None), ("１２", None), ("\t12 ", 12), (None, None)],
)
def test_duration_seconds(spark, text, expected):
    assert _one(spark, duration_seconds, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("20181231235959", dt.datetime(2018, 12, 31, 23, 59, 59)), ("20180230000000", None), ("20181301000000", None),
     ("20180101240000", None), ("2018-06-13 02:31:47", None), ("201801010000001", None), ("2018010100000", None)],
)
def test_call_timestamp(spark, text, expected):
    assert _one(spark, call_timestamp, text) == expected


def test_epoch_seconds_ignores_session_zone(spark):
    ts = dt.datetime(2018, 3, 25, 2, 30, 0)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = _one(spark, epoch_seconds_utc, ts, "v timestamp_ntz")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int((ts - dt.datetime(1970, 1, 1)).total_seconds())


@pytest.mark.parametrize("n,expected", [(0, "0000"), (45, "0045"), (12345, "12345"), (-5, "-0005"), (None, None)])
def test_pad_duration(spark, n, expected):
    assert _one(spark, pad_duration, n, "v int") == expected


@pytest.mark.parametrize("text", ["4567", "201810", "0000", "２０18ab", "zzzzzz"])
def test_java_string_hash(spark, text):
    h = 0
    for ch in text:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    expected = h - (1 << 32) if h >= 1 << 31 else h
    assert _one(spark, lambda c: java_string_hash(c, len(text)), text) == expected


def test_java_string_hash_examples(spark):
    assert _one(spark, lambda c: java_string_hash(c, 4), "4567") == 1601794
    assert _one(spark, lambda c: java_string_hash(c, 6), "201810") == 1477301700


def test_salt_pads_short_numbers(spark):
    df = spark.createDataFrame([("12", "201801"), ("0012", "201801")], "tel string, month string")
    salts = [r[0] for r in df.select(salt_bucket("tel", "month")).collect()]
    assert salts[0] == salts[1]
    assert 0 <= salts[0] < 6
