"""Jobs that account for the health of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators import decode as D
from dialtone.operators import quality as Q
from dialtone.plans.call_reports import CALLS_SQL
from dialtone.sources.tables import read_messages

MESSAGES_REJECTS_SQL = CALLS_SQL + "SELECT seq, value, reason FROM msg WHERE reason IS NOT NULL"

MESSAGE_QUALITY_SUMMARY_SQL = CALLS_SQL + """
, d AS (SELECT seq, CAST(timezone('UTC', publish_ts) AS DATE) AS day, reason FROM msg),
  r AS (SELECT CAST(timezone('UTC', publish_ts) AS DATE) AS day, count(*) AS rows FROM call_messages GROUP BY 1)
SELECT r.day, r.rows, count(*) AS messages, r.rows - count(*) AS redelivered,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'malformed') AS malformed,
       count(*) FILTER (WHERE reason = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE reason = 'short_calltime') AS short_calltime
FROM d JOIN r ON d.day = r.day GROUP BY r.day, r.rows
"""

CORRECTION_AUDIT_SQL = CALLS_SQL + """
SELECT caller, callee, calltime, count(*) AS messages, count(DISTINCT duration) AS durations,
       arg_min(duration, seq) AS first_duration, arg_max(duration, seq) AS final_duration, max(seq) AS final_seq
FROM acc GROUP BY 1, 2, 3 HAVING count(DISTINCT duration) >= 2
"""

DUPLICATE_MESSAGE_SUMMARY_SQL = CALLS_SQL + """
, k AS (SELECT caller, callee, calltime, count(*) AS seqs, count(DISTINCT duration) AS texts FROM acc GROUP BY 1, 2, 3)
SELECT (SELECT count(*) FROM call_messages) AS rows, (SELECT count(*) FROM msg) AS messages,
       (SELECT count(*) FROM acc) AS accepted, (SELECT count(*) FROM k) AS calls,
       (SELECT count(*) FROM k WHERE seqs >= 2) AS replayed_calls,
       (SELECT count(*) FROM k WHERE texts >= 2) AS corrected_calls
"""

OFFSET_GAP_CHECK_SQL = """
SELECT kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(DISTINCT kafka_offset) AS offsets,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       count(*) - count(DISTINCT kafka_offset) AS repeated_rows
FROM call_messages GROUP BY kafka_partition
"""

LATE_ARRIVAL_REPORT_SQL = CALLS_SQL + """
, t AS (
  SELECT seq, substr(calltime, 1, 6) AS month,
         epoch_us(publish_ts) - epoch_us(CAST(strptime(calltime, '%Y%m%d%H%M%S') AS TIMESTAMP)) AS lag_us
  FROM acc
  WHERE regexp_matches(calltime, '^[0-9]{14}$') AND try_strptime(calltime, '%Y%m%d%H%M%S') IS NOT NULL)
SELECT month,
       CASE WHEN lag_us < 0 THEN 'early' WHEN lag_us < 60000000 THEN 'minute' WHEN lag_us < 3600000000 THEN 'hour'
            WHEN lag_us < 86400000000 THEN 'day' WHEN lag_us < 2592000000000 THEN 'month' ELSE 'later' END AS bucket,
       count(*) AS messages
FROM t GROUP BY 1, 2
"""


def messages_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest quarantine: every message that cannot become a call, with the reason."""
    return D.rejected_messages(read_messages(spark, data_dir))


def message_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivered, redelivered, accepted and rejected message counts."""
    return Q.message_quality_summary(read_messages(spark, data_dir))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose duration was changed by a later message."""
    return Q.correction_audit(read_messages(spark, data_dir))


def duplicate_message_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the log is redelivery, replay and correction."""
    return Q.duplicate_message_summary(read_messages(spark, data_dir))


def offset_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and repeated offsets per topic partition."""
    return Q.offset_gap_check(read_messages(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication lag of accepted messages, bucketed, per call month."""
    return Q.late_arrival_report(read_messages(spark, data_dir))


def extra_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexpected top-level JSON keys and how often they occur."""
    return Q.extra_key_report(read_messages(spark, data_dir))


EXTRA_KEY_REPORT_SQL = """
WITH m AS (
  SELECT DISTINCT seq, value FROM call_messages
  WHERE value IS NOT NULL AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'),
k AS (SELECT seq, value, unnest(json_keys(value)) AS key_name FROM m)
SELECT key_name, count(DISTINCT seq) AS messages,
       CAST(max(length(CAST(json_extract(value, '$."' || key_name || '"') AS VARCHAR))) AS INTEGER) AS max_length
FROM k WHERE key_name NOT IN ('call1', 'call2', 'calltime', 'duration') GROUP BY 1
"""
