"""Seeded call generation: bounds, distinct parties, determinism, message round trip."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtone.functions.wire import parse_wire
from dialtone.operators import contacts as K
from dialtone.operators import generate as G
from dialtone.operators.calls import latest_calls
from dialtone.sources.tables import CONTACT_LINES, MESSAGES
from tests.fixtures import contacts_df


def _entries(spark):
    return K.contacts_load(contacts_df(spark))


def test_generated_calls_respect_bounds(spark):
    calls = G.generate_calls(spark, _entries(spark), 2000, seed=7).collect()
    assert len(calls) == 2000 and sorted(c.id for c in calls) == list(range(2000))
    tels = {"13800000001", "13800000002", "01000000003"}
    for c in calls:
        assert c.caller in tels and c.callee in tels
        assert "20180101000000" <= c.calltime < "20190101000000"
        assert 0 <= c.duration_s < 3000
    # 13800000001 is listed twice, so it is the only number that can call itself.
    assert {c.caller for c in calls if c.caller == c.callee} <= {"13800000001"}


def test_generation_ignores_partitioning(spark):
    a = G.generate_calls(spark, _entries(spark).repartition(1), 500, seed=3)
    b = G.generate_calls(spark, _entries(spark).repartition(7), 500, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    c = G.generate_calls(spark, _entries(spark), 500, seed=4)
    assert sorted(a.collect()) != sorted(c.collect())


def test_draws_are_roughly_uniform(spark):
    calls = G.generate_calls(spark, _entries(spark), 4000, seed=11)
    shares = [r["count"] / 4000 for r in calls.groupBy("caller").count().collect()]
    # Four entries: the number listed twice gets half of the draws, the others a quarter.
    assert np.allclose(sorted(shares), [0.25, 0.25, 0.5], atol=0.03)


def test_fewer_than_two_entries_fails(spark):
    one = spark.createDataFrame([(1, "13800000001\tA")], CONTACT_LINES)
    with pytest.raises(ValueError):
        G.generate_calls(spark, K.contacts_load(one), 10)


def test_published_messages_decode_back(spark):
    calls = G.generate_calls(spark, _entries(spark), 300, seed=5)
    published = G.publish_calls(calls)
    parsed = published.select(parse_wire("value").alias("w")).select("w.*")
    assert parsed.where(F.col("duration").rlike("^[0-9]{4}$")).count() == 300
    messages = published.select(F.monotonically_increasing_id().alias("seq"), F.lit(0).alias("kafka_partition"),
                                F.lit(0).cast("bigint").alias("kafka_offset"), F.current_timestamp().alias("publish_ts"), "value")
    back = latest_calls(spark.createDataFrame(messages.collect(), MESSAGES))
    want = calls.groupBy("caller", "callee", "calltime").agg(F.max("id").alias("id"))
    assert back.count() == want.count()
