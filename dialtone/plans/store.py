"""Jobs on the wide-column call store: cells, snapshots, merges and the salted table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.operators import calls as C
from dialtone.operators import cells as S
from dialtone.operators import store as T
from dialtone.operators import versioned as V
from dialtone.operators.decode import accepted_messages
from dialtone.plans.call_reports import CALLS_SQL, java_hash_sql
from dialtone.sources.exports import export_lines
from dialtone.sources.tables import CELLS, read_cells, read_messages, read_requests
from dialtone.sources.workspace import fresh_dir, materialize

# SQL: one row per row key with its four call cells (``scan``).
SCAN_SQL = r"""
WITH scan AS (
  SELECT row_key,
         max(value) FILTER (WHERE family = 'caller' AND qualifier = 'caller1') AS caller,
         max(value) FILTER (WHERE family = 'caller' AND qualifier = 'caller2') AS callee,
         max(value) FILTER (WHERE family = 'info' AND qualifier = 'calltime') AS calltime,
         max(value) FILTER (WHERE family = 'info' AND qualifier = 'duration') AS duration
  FROM call_cells GROUP BY row_key)
"""

CALLS_SCAN_CELLS_SQL = SCAN_SQL + r"""
SELECT row_key, caller, callee, calltime, duration,
       CASE WHEN regexp_matches(duration, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_replace(duration, '\s', '', 'g') AS INTEGER) END AS duration_s
FROM scan
"""

STORE_SNAPSHOT_REPORTS_SQL = SCAN_SQL + """
SELECT caller, substr(calltime, 1, 6) AS month, count(*) AS sum_count FROM scan
WHERE caller IS NOT NULL AND calltime IS NOT NULL AND length(calltime) >= 6 GROUP BY 1, 2
"""

CELLS_INCOMPLETE_ROWS_SQL = """
SELECT row_key,
       concat_ws(',',
         CASE WHEN count(*) FILTER (WHERE family = 'caller' AND qualifier = 'caller1') = 0 THEN 'caller:caller1' END,
         CASE WHEN count(*) FILTER (WHERE family = 'caller' AND qualifier = 'caller2') = 0 THEN 'caller:caller2' END,
         CASE WHEN count(*) FILTER (WHERE family = 'info' AND qualifier = 'calltime') = 0 THEN 'info:calltime' END,
         CASE WHEN count(*) FILTER (WHERE family = 'info' AND qualifier = 'duration') = 0 THEN 'info:duration' END) AS missing,
       CAST(count(*) FILTER (WHERE NOT ((family = 'caller' AND qualifier IN ('caller1', 'caller2'))
                                     OR (family = 'info' AND qualifier IN ('calltime', 'duration')))) AS INTEGER) AS extra
FROM call_cells GROUP BY row_key
HAVING missing <> '' OR extra > 0
"""

CALLS_TO_CELLS_SQL = CALLS_SQL + """
, rk AS (
  SELECT caller || '-' || callee || '-' || calltime AS row_key,
         arg_max(struct_pack(caller := caller, callee := callee, calltime := calltime, duration := duration), seq) AS c
  FROM calls GROUP BY 1)
SELECT row_key, 'caller' AS family, 'caller1' AS qualifier, c.caller AS value FROM rk
UNION ALL SELECT row_key, 'caller', 'caller2', c.callee FROM rk
UNION ALL SELECT row_key, 'info', 'calltime', c.calltime FROM rk
UNION ALL SELECT row_key, 'info', 'duration', c.duration FROM rk
"""

STORE_MERGE_MESSAGES_SQL = CALLS_SQL + """
, scan AS (
  SELECT row_key,
         max(value) FILTER (WHERE family = 'caller' AND qualifier = 'caller1') AS caller,
         max(value) FILTER (WHERE family = 'caller' AND qualifier = 'caller2') AS callee,
         max(value) FILTER (WHERE family = 'info' AND qualifier = 'calltime') AS calltime,
         max(value) FILTER (WHERE family = 'info' AND qualifier = 'duration') AS duration
  FROM call_cells GROUP BY row_key),
stored AS (
  SELECT caller, callee, calltime, arg_max(duration, row_key) AS duration
  FROM scan WHERE caller IS NOT NULL AND callee IS NOT NULL AND calltime IS NOT NULL
  GROUP BY 1, 2, 3),
merged AS (
  SELECT c.caller, c.callee, c.calltime, c.duration, 'message' AS source, c.seq FROM calls c
  UNION ALL
  SELECT s.caller, s.callee, s.calltime, s.duration, 'store', NULL FROM stored s
  WHERE NOT EXISTS (SELECT 1 FROM calls c WHERE c.caller = s.caller AND c.callee = s.callee AND c.calltime = s.calltime))
SELECT caller, callee, calltime, duration,
       CASE WHEN regexp_matches(duration, '^\\s*[+-]?[0-9]+\\s*$')
            THEN TRY_CAST(regexp_replace(duration, '\\s', '', 'g') AS INTEGER) END AS duration_s,
       source, seq
FROM merged
"""

STORE_COMPACT_SALTED_SQL = CALLS_SQL + f"""
SELECT caller, callee, calltime, duration_s, seq, month,
       CAST(abs(xor({java_hash_sql("lpad(right(caller, 4), 4, '0')", 4)}, {java_hash_sql("month", 6)})) % 6 AS INTEGER) AS salt,
       caller || '-' || callee || '-' || calltime AS row_key
FROM calls
"""

SALT_BUCKET_BALANCE_SQL = CALLS_SQL + f"""
SELECT month, CAST(abs(xor({java_hash_sql("lpad(right(caller, 4), 4, '0')", 4)}, {java_hash_sql("month", 6)})) % 6 AS INTEGER) AS salt,
       count(*) AS calls, count(DISTINCT caller) AS callers
FROM calls GROUP BY 1, 2
"""


def calls_scan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per stored call of the store snapshot."""
    return S.scan_cells(read_cells(spark, data_dir))


def calls_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four store cells of every call in the message log."""
    return S.calls_to_cells(read_messages(spark, data_dir))


def cells_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored calls with missing or unexpected cells."""
    return S.incomplete_rows(read_cells(spark, data_dir))


def store_snapshot_reports(spark: SparkSession, data_dir: str, export_to: str | None = None) -> DataFrame:
    """Calls per caller per month from the store snapshot, also exported as ``(caller,month,count)`` lines."""
    report = materialize(spark, S.snapshot_monthly_counts(read_cells(spark, data_dir)), "snapshot_counts")
    target = export_to or fresh_dir(spark, "snapshot_report")
    export_lines(report, target, "caller", "month", "sum_count")
    return report


def store_merge_messages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Apply the message log to the store snapshot and write the merged table to a new folder."""
    merged = S.merge_messages_into_store(read_cells(spark, data_dir), accepted_messages(read_messages(spark, data_dir)))
    target = out_path or fresh_dir(spark, "merged_store")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(merged.schema).parquet(target)


def store_compact_salted(spark: SparkSession, data_dir: str, buckets: int = 6, namespace: str = "calls_store",
                         table: str | None = None) -> DataFrame:
    """Rebuild the keyed call table from the whole log, laid out by month and salt bucket."""
    calls = C.latest_calls(read_messages(spark, data_dir))
    table = table or f"calls_{uuid.uuid4().hex[:12]}"
    written = T.rebuild_table(spark, calls, namespace, table, fresh_dir(spark, f"salted/{table}"), buckets)
    return written.select("caller", "callee", "calltime", "duration_s", "seq", "month", "salt", "row_key")


def salt_bucket_balance(spark: SparkSession, data_dir: str, buckets: int = 6) -> DataFrame:
    """Calls and distinct callers per month and salt bucket of the salted layout."""
    laid = T.salted_layout(C.call_keys(read_messages(spark, data_dir)), buckets)
    per_caller = laid.groupBy("month", "salt", "caller").agg(F.count(F.lit(1)).alias("n"))
    return per_caller.groupBy("month", "salt").agg(
        F.sum("n").cast("bigint").alias("calls"), F.count(F.lit(1)).alias("callers")
    )


STORE_SNAPSHOT_DRIFT_SQL = CALLS_SQL + """
, scan AS (
  SELECT row_key,
         max(value) FILTER (WHERE family = 'caller' AND qualifier = 'caller1') AS caller,
         max(value) FILTER (WHERE family = 'caller' AND qualifier = 'caller2') AS callee,
         max(value) FILTER (WHERE family = 'info' AND qualifier = 'calltime') AS calltime,
         max(value) FILTER (WHERE family = 'info' AND qualifier = 'duration') AS duration
  FROM call_cells GROUP BY row_key),
stored AS (
  SELECT caller, callee, calltime, arg_max(duration, row_key) AS store_duration
  FROM scan WHERE caller IS NOT NULL AND callee IS NOT NULL AND calltime IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(s.caller, c.caller) AS caller, coalesce(s.callee, c.callee) AS callee,
       coalesce(s.calltime, c.calltime) AS calltime, s.store_duration, c.duration AS call_duration,
       CASE WHEN s.caller IS NULL THEN 'missing' WHEN c.caller IS NULL THEN 'store_only'
            WHEN s.store_duration IS NOT DISTINCT FROM c.duration THEN 'equal' ELSE 'stale' END AS status
FROM stored s FULL OUTER JOIN calls c ON s.caller = c.caller AND s.callee = c.callee AND s.calltime = c.calltime
"""


def store_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call of the store snapshot or the message log, classified as missing, store_only, stale or equal."""
    return S.snapshot_drift(read_cells(spark, data_dir), C.latest_calls(read_messages(spark, data_dir)))


SUBSCRIBER_ERASURE_SQL = """
WITH gone AS (SELECT DISTINCT tel FROM lookup_requests WHERE tel IS NOT NULL),
named AS (
  SELECT row_key, unnest(string_split(row_key, '-')) AS tel FROM call_cells
  UNION SELECT row_key, value FROM call_cells WHERE family = 'caller' AND qualifier IN ('caller1', 'caller2'))
SELECT row_key, family, qualifier, value FROM call_cells
WHERE row_key NOT IN (SELECT row_key FROM named JOIN gone USING (tel))
"""

STORE_REKEY_SALTED_SQL = SCAN_SQL + f"""
, keyed AS (
  SELECT max(row_key) AS old_key,
         CAST(abs(xor({java_hash_sql("lpad(right(caller, 4), 4, '0')", 4)}, {java_hash_sql("substr(calltime, 1, 6)", 6)})) % 6 AS INTEGER)
         || '_' || caller || '_' || calltime || '_' || callee AS new_key
  FROM scan WHERE caller IS NOT NULL AND callee IS NOT NULL AND length(calltime) >= 6 GROUP BY new_key)
SELECT new_key AS row_key, family, qualifier, value FROM call_cells JOIN keyed ON row_key = old_key
"""


def subscriber_erasure(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Erase all calls of the subscribers in the request table and write the remaining cells as a new store."""
    target = out_path or fresh_dir(spark, "erased_store")
    S.without_subscribers(read_cells(spark, data_dir), read_requests(spark, data_dir)).write.parquet(target)
    return spark.read.schema(CELLS).parquet(target)


def store_rekey_salted(spark: SparkSession, data_dir: str, out_path: str | None = None, buckets: int = 6) -> DataFrame:
    """Write the call store anew under salted month keys, and the calls that cannot have one with the reason.

    ``out_path`` gets the folders ``cells``, laid out by salt, and ``rejects``.
    """
    target = out_path or fresh_dir(spark, "salted_cells")
    cells = read_cells(spark, data_dir)
    keys = materialize(spark, S.salted_row_keys(cells, buckets), "salted_row_keys")
    keys.where("reason IS NOT NULL").select("row_key", "reason").write.parquet(f"{target}/rejects")
    moved = S.rekeyed(cells, keys).repartitionByRange("salt", "row_key").sortWithinPartitions("salt", "row_key")
    moved.write.partitionBy("salt").parquet(f"{target}/cells")
    return spark.read.schema(moved.schema).parquet(f"{target}/cells").drop("salt")


STORE_COMPACT_INCREMENTAL_SQL = CALLS_SQL + f"""
, published AS (SELECT DISTINCT seq, publish_ts FROM acc)
SELECT month, CAST(abs(xor({java_hash_sql("lpad(right(caller, 4), 4, '0')", 4)}, {java_hash_sql("month", 6)})) % 6 AS INTEGER) AS salt,
       count(*) AS calls, bool_or(publish_ts >= TIMESTAMPTZ '2019-09-01 00:00:00+00') AS changed
FROM calls JOIN published USING (seq) GROUP BY 1, 2
"""


def store_compact_incremental(spark: SparkSession, data_dir: str, since: str = "2019-09-01 00:00:00Z", root: str | None = None) -> DataFrame:
    """Add the messages published ``since`` then to the salted table of the earlier ones; calls by folder and whether it changed."""
    root = root or fresh_dir(spark, "versioned_calls")
    accepted = accepted_messages(read_messages(spark, data_dir), keep=("publish_ts",))
    new = F.col("publish_ts") >= F.lit(since).cast("timestamp")
    before = V.add_messages(spark, root, accepted.where(~new))
    after = V.add_messages(spark, root, accepted.where(new))
    changed = F.col("folder_version") == F.lit(after) if after != before else F.lit(False)
    return V.manifest(spark, root).select("month", "salt", "calls", changed.alias("changed"))
