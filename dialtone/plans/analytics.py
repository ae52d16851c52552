"""Approximate and behavioural analytics over the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators import calls as C
from dialtone.operators import insights as I
from dialtone.operators import reports as R
from dialtone.operators import sketches as S
from dialtone.operators.decode import accepted_messages
from dialtone.operators.levels import volume_levels
from dialtone.plans.call_reports import CALLS_SQL
from dialtone.sources.tables import read_messages
from dialtone.sources.workspace import fresh_dir


def approx_distinct_callees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different numbers each caller reached."""
    return S.approx_distinct_callees(accepted_messages(read_messages(spark, data_dir)))


def approx_monthly_active_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct callers per month, with the exact number of calls."""
    return S.approx_monthly_active_callers(C.call_keys(read_messages(spark, data_dir)))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile call duration per month."""
    return S.approx_duration_quantiles(C.latest_calls(read_messages(spark, data_dir)))


def approx_top_callers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest callers by number of calls."""
    return S.top_callers(C.call_keys(read_messages(spark, data_dir)), k)


def caller_behavior_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Behaviour segments of callers from volume, duration, partners and time of day."""
    return I.behavior_clusters(C.latest_calls(read_messages(spark, data_dir)), k)


def call_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's call count per caller from the trend of past monthly counts."""
    return I.volume_forecast(C.call_keys(read_messages(spark, data_dir)))


def nuisance_caller_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely nuisance callers: many different, unrelated numbers, short calls."""
    return I.nuisance_scores(C.latest_calls(read_messages(spark, data_dir)))


#: Exact counts, which the estimates equal as long as a span has fewer callers than a summary holds.
SPAN_ACTIVE_CALLERS_SQL = CALLS_SQL + """
, active AS (SELECT DISTINCT month, caller FROM calls WHERE regexp_matches(month, '^[0-9]{4}(0[1-9]|1[0-2])$')),
months AS (SELECT DISTINCT month FROM active),
spans AS (SELECT f.month AS from_month, t.month AS to_month FROM months f JOIN months t ON f.month <= t.month),
back AS (SELECT a.month AS from_month, b.month AS to_month, count(*) AS n FROM active a JOIN active b USING (caller) GROUP BY 1, 2)
SELECT from_month, to_month, CAST(count(DISTINCT caller) AS DOUBLE) AS callers_est, CAST(coalesce(any_value(n), 0) AS DOUBLE) AS returning_est
FROM spans JOIN active ON month BETWEEN from_month AND to_month LEFT JOIN back USING (from_month, to_month) GROUP BY 1, 2
"""


def span_active_callers(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Estimated distinct callers over every span of months, and how many come back.

    The daily summaries are written to the new folder ``summaries``; without it, to the work folder.
    ``sketches.span_callers`` answers from them later without the log.
    """
    path = summaries or fresh_dir(spark, "spans/daily")
    S.daily_caller_sketches(accepted_messages(read_messages(spark, data_dir))).write.parquet(path)
    return S.span_callers(spark.read.parquet(path))


def caller_volume_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady level in each caller's monthly call volume, to show when it changed lastingly."""
    return volume_levels(R.monthly_call_counts(C.call_keys(read_messages(spark, data_dir))))
