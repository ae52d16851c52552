"""Streaming jobs run over the message table as a stream, to completion.

Each function streams ``call_messages`` with an ``availableNow`` trigger
into fresh folders under the session's work folder (sinks and checkpoints),
waits for the stream to drain and returns the sink's current content.  In
production the same builders run with a processing-time trigger over the
topic (:func:`dialtone.sources.stream.kafka_message_stream`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.plans.call_reports import CALLS_SQL, CALLS_UPSERT_SQL, MONTHLY_CALL_COUNTS_SQL, PAIR_CALL_COUNTS_SQL
from dialtone.plans.store import CALLS_TO_CELLS_SQL
from dialtone.sources.stream import file_message_stream
from dialtone.sources.tables import table_path
from dialtone.sources.workspace import fresh_dir
from dialtone.streaming import counts as N
from dialtone.streaming import jobs as J

DRAIN = {"availableNow": True}

INGEST_CALL_STREAM_SQL = CALLS_SQL + r"""
SELECT seq, caller, callee, calltime, duration,
       CASE WHEN regexp_matches(duration, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_replace(duration, '\s', '', 'g') AS INTEGER) END AS duration_s,
       CASE WHEN regexp_matches(calltime, '^[0-9]{14}$') THEN try_strptime(calltime, '%Y%m%d%H%M%S') END AS call_ts,
       substr(calltime, 1, 6) AS month
FROM acc
"""

STREAM_KEYED_STORE_SQL = CALLS_UPSERT_SQL
STREAM_MONTHLY_COUNTS_SQL = MONTHLY_CALL_COUNTS_SQL
STREAM_PAIR_COUNTS_SQL = PAIR_CALL_COUNTS_SQL
STREAM_TO_CELLS_SQL = CALLS_TO_CELLS_SQL

STREAM_REJECT_COUNTS_SQL = CALLS_SQL + """
SELECT date_trunc('hour', timezone('UTC', publish_ts)) AS hour, reason, count(*) AS rejects
FROM msg WHERE reason IS NOT NULL GROUP BY 1, 2
"""

STREAM_PUBLISH_RATE_WINDOWS_SQL = """
WITH m AS (SELECT DISTINCT seq, publish_ts, value FROM call_messages)
SELECT time_bucket(INTERVAL 10 MINUTES, timezone('UTC', publish_ts)) AS window_start, count(*) AS messages,
       CAST(sum(coalesce(length(value), 0)) AS BIGINT) AS bytes
FROM m GROUP BY 1
"""

STREAM_LATE_CALLS_SQL = CALLS_SQL + """
, t AS (
  SELECT seq, caller, calltime, publish_ts,
         epoch_us(publish_ts) - epoch_us(CAST(strptime(calltime, '%Y%m%d%H%M%S') AS TIMESTAMP)) AS lag_us
  FROM acc
  WHERE regexp_matches(calltime, '^[0-9]{14}$') AND try_strptime(calltime, '%Y%m%d%H%M%S') IS NOT NULL)
SELECT seq, caller, calltime, publish_ts, CAST(floor(lag_us / 1000000) AS BIGINT) AS lag_s
FROM t WHERE lag_us > 86400000000
"""


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_message_stream(spark, table_path(data_dir, "call_messages"))


def _run(query) -> None:
    query.awaitTermination()


def ingest_call_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream into a call log and a quarantine; return the call log."""
    root = fresh_dir(spark, "ingest")
    _run(J.ingest(_source(spark, data_dir), f"{root}/calls", f"{root}/quarantine", f"{root}/checkpoint", DRAIN))
    log = J.read_call_log(spark, f"{root}/calls")
    return log.drop("publish_ts")


def stream_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream and read the keyed call table it maintains."""
    root = fresh_dir(spark, "keyed_store")
    _run(J.ingest(_source(spark, data_dir), f"{root}/calls", f"{root}/quarantine", f"{root}/checkpoint", DRAIN))
    J.compact_calls(spark, f"{root}/calls")
    return J.keyed_store(spark, f"{root}/calls")


INGEST_UNKEYED_TOPIC_SQL = CALLS_SQL + r"""
, record AS (
  SELECT json_extract_string(value, '$.call1') AS caller, json_extract_string(value, '$.call2') AS callee,
         json_extract_string(value, '$.calltime') AS calltime, json_extract_string(value, '$.duration') AS duration,
         publish_ts, kafka_partition, kafka_offset
  FROM msg WHERE reason IS NULL)
SELECT caller, callee, calltime, duration,
       CASE WHEN regexp_matches(duration, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_replace(duration, '\s', '', 'g') AS INTEGER) END AS duration_s,
       publish_ts, kafka_partition, kafka_offset
FROM record
QUALIFY row_number() OVER (PARTITION BY caller, callee, calltime ORDER BY publish_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""


def ingest_unkeyed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the keyed call table current from topic records without keys, in the topic's own order."""
    root = fresh_dir(spark, "unkeyed_topic")
    records = _source(spark, data_dir).drop("seq")
    _run(J.ingest_topic(records, f"{root}/calls", f"{root}/quarantine", f"{root}/checkpoint", DRAIN))
    return J.topic_store(spark, f"{root}/calls")



def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per caller per month maintained as messages stream in."""
    root = fresh_dir(spark, "stream_monthly")
    _run(N.count_calls(_source(spark, data_dir), N.MONTHLY, root, f"{root}/checkpoint", DRAIN))
    return N.sums(spark, f"{root}/counts", N.MONTHLY)


def stream_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed caller-callee call counts maintained as messages stream in."""
    root = fresh_dir(spark, "stream_pairs")
    _run(N.count_calls(_source(spark, data_dir), N.PAIRS, root, f"{root}/checkpoint", DRAIN))
    return N.sums(spark, f"{root}/counts", N.PAIRS)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per publish hour and reason."""
    root = fresh_dir(spark, "stream_rejects")
    _run(N.count_rejects(_source(spark, data_dir), root, f"{root}/checkpoint", DRAIN))
    return N.sums(spark, f"{root}/counts", N.REJECTS)


def stream_publish_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message throughput per ten-minute publish window, as last reported."""
    root = fresh_dir(spark, "stream_rate")
    _run(N.report_windows(_source(spark, data_dir), root, f"{root}/checkpoint", DRAIN))
    N.report_open_windows(spark, root)
    return N.latest_reports(spark, root)


#: A call enters the first report after the day it became known, once its month is over.
STREAM_MONTH_CLOSE_REPORTS_SQL = CALLS_SQL + r"""
, known AS (
  SELECT substr(calltime, 1, 6) AS month, caller, callee, calltime, CAST(timezone('UTC', min(publish_ts)) AS DATE) AS day
  FROM acc WHERE regexp_matches(substr(calltime, 1, 6), '^[0-9]{4}(0[1-9]|1[0-2])$') GROUP BY caller, callee, calltime),
entry AS (
  SELECT month, caller, greatest(day + 1, CAST(strptime(month || '01', '%Y%m%d') + INTERVAL 1 MONTH AS DATE)) AS reported_on, count(*) AS n
  FROM known GROUP BY 1, 2, 3)
SELECT month, caller, reported_on, CAST(sum(n) OVER (PARTITION BY month, caller ORDER BY reported_on) AS BIGINT) AS sum_count FROM entry
"""


def stream_month_close_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caller's calls when a month closes, and again whenever late calls change a closed month."""
    root = fresh_dir(spark, "stream_months")
    _run(N.report_months(_source(spark, data_dir), root, f"{root}/checkpoint", DRAIN))
    return N.month_reports(spark, root)


def stream_late_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted calls published more than a day after they took place."""
    root = fresh_dir(spark, "late_calls")
    late = J.late_calls_stream(_source(spark, data_dir))
    _run(J.start_query(late, f"{root}/checkpoint", DRAIN, f"{root}/late"))
    return spark.read.schema(late.schema).parquet(f"{root}/late").distinct()


def stream_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accepted messages into the cell store (rejects to a quarantine); return the store content."""
    root = fresh_dir(spark, "cells")
    _run(J.ingest_cells(_source(spark, data_dir), f"{root}/cells", f"{root}/quarantine", f"{root}/checkpoint", DRAIN))
    return J.read_cell_store(spark, f"{root}/cells")
