"""Jobs on the monthly report table kept in a database.

The report table given with the data is first copied into a writable table
(:class:`CatalogReportTable`); the same operations run against a real
database through :class:`JdbcReportTable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators import calls as C
from dialtone.operators import report_table as RT
from dialtone.operators import reports as R
from dialtone.operators.decode import accepted_messages
from dialtone.plans.call_reports import CALLS_SQL
from dialtone.sources.report_sink import CatalogReportTable
from dialtone.sources.tables import read_messages, read_report_table
from dialtone.sources.workspace import materialize

_NEW_SQL = CALLS_SQL + """
, new AS (SELECT caller, month, count(*) AS sum_count FROM calls GROUP BY caller, month)
"""

REPORT_TABLE_DUPLICATES_SQL = """
SELECT caller, month, count(*) AS rows, count(DISTINCT sum_count) AS counts, max(sum_count) AS max_count
FROM tb_month_tel GROUP BY caller, month HAVING count(*) > 1
"""

REPORT_RECONCILE_SQL = _NEW_SQL + """
, old AS (SELECT caller, month, max(sum_count) AS old_count FROM tb_month_tel GROUP BY 1, 2)
SELECT coalesce(o.caller, n.caller) AS caller, coalesce(o.month, n.month) AS month, o.old_count,
       n.sum_count AS new_count,
       CASE WHEN o.old_count IS NULL THEN 'added' WHEN n.sum_count IS NULL THEN 'removed'
            WHEN o.old_count = n.sum_count THEN 'same' ELSE 'changed' END AS status
FROM old o FULL OUTER JOIN new n ON o.caller = n.caller AND o.month = n.month
"""

REPORT_UPSERT_MERGE_SQL = _NEW_SQL + """
SELECT caller, month, sum_count FROM new
UNION ALL
SELECT t.caller, t.month, t.sum_count FROM tb_month_tel t
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.caller = t.caller AND n.month = t.month)
"""

REPORT_JDBC_OVERWRITE_SQL = _NEW_SQL + "SELECT caller, month, sum_count FROM new"

MONTHLY_REPORT_TO_DATABASE_SQL = _NEW_SQL + """
SELECT caller, month, sum_count FROM tb_month_tel UNION ALL SELECT caller, month, sum_count FROM new
"""


def _fresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_call_counts(C.call_keys(read_messages(spark, data_dir)))


def _staged_table(spark: SparkSession, data_dir: str) -> CatalogReportTable:
    return CatalogReportTable.create(spark, read_report_table(spark, data_dir))


def report_table_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or conflicting caller-month rows in the report table."""
    return RT.table_duplicates(read_report_table(spark, data_dir))


def report_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh monthly report compared caller-month by caller-month with the table."""
    return RT.reconcile(_fresh_report(spark, data_dir), read_report_table(spark, data_dir))


def report_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a fresh report into the table, replacing each caller-month it covers."""
    table = _staged_table(spark, data_dir)
    table.merge(_fresh_report(spark, data_dir))
    return table.read()


def report_jdbc_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table's contents with a fresh monthly report, for safe reruns."""
    table = _staged_table(spark, data_dir)
    table.overwrite(_fresh_report(spark, data_dir))
    return table.read()


def monthly_report_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a fresh monthly report to the table, leaving existing rows untouched."""
    table = _staged_table(spark, data_dir)
    table.append(_fresh_report(spark, data_dir))
    return table.read()


REPORT_TABLE_REPAIR_SQL = CALLS_SQL + r"""
, known AS (SELECT DISTINCT caller AS tel FROM acc),
damaged AS (SELECT regexp_replace(tel, '^\+?0*', '') AS cut, min(tel) AS tel FROM known GROUP BY 1 HAVING count(*) = 1),
fixed AS (
  SELECT coalesce(d.tel, t.caller) AS caller, month, sum_count, d.tel IS NOT NULL AS restored FROM tb_month_tel t
  LEFT JOIN (SELECT * FROM damaged WHERE cut NOT IN (SELECT tel FROM known)) d ON d.cut = t.caller)
SELECT caller, month, max(sum_count) AS sum_count, count(*) AS table_rows, bool_or(restored) AS restored FROM fixed GROUP BY 1, 2
"""


def report_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table with damaged callers restored and repeated rows merged, written beside the old one."""
    callers = accepted_messages(read_messages(spark, data_dir)).select("caller").distinct()
    return materialize(spark, RT.repaired(read_report_table(spark, data_dir), callers), "report_table/repaired")
