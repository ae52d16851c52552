"""Sinks for the monthly report table ``tb_month_tel(caller, month, sum_count)``.

Two backends share one interface (``read``, ``append``, ``overwrite``,
``merge``):

* :class:`JdbcReportTable` writes to a relational database with Spark's JDBC
  writer, which binds every value as a statement parameter (text columns
  stay text, so leading zeros and ``+`` survive) and batches inserts.  A
  merge stages the new rows in a side table and swaps them in with one
  transaction, so readers never see the caller-months missing.
* :class:`CatalogReportTable` keeps the table as Parquet files registered in
  the Spark catalog.  A merge writes a complete new version to a fresh
  folder and then points the table at it with one catalog update.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators.report_table import merged_content
from dialtone.sources.tables import MONTHLY
from dialtone.sources.workspace import fresh_dir

_COLUMN_TYPES = "caller VARCHAR(64), month VARCHAR(6), sum_count BIGINT"


class JdbcReportTable:
    """The report table in a database reached through JDBC."""

    def __init__(self, spark: SparkSession, url: str, table: str = "tb_month_tel",
                 properties: dict[str, str] | None = None, batch_size: int = 1000, partitions: int = 8):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.partitions = partitions

    def _writer(self, df: DataFrame, mode: str, table: str):
        return (
            df.select("caller", "month", "sum_count")
            .repartition(self.partitions)
            .write.mode(mode)
            .option("batchsize", str(self.batch_size))
            .option("createTableColumnTypes", _COLUMN_TYPES)
            .option("truncate", "true")
            .jdbc(self.url, table, properties=self.properties)
        )

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)

    def append(self, report: DataFrame) -> None:
        """Insert the report rows; existing rows, repeats included, stay untouched."""
        self._writer(report, "append", self.table)

    def overwrite(self, report: DataFrame) -> None:
        """Replace the table's rows with the report (the table definition is kept)."""
        self._writer(report, "overwrite", self.table)

    def merge(self, report: DataFrame) -> None:
        """Replace each caller-month the report covers, in one transaction."""
        staging = f"{self.table}_stage_{uuid.uuid4().hex[:12]}"
        self._writer(report, "overwrite", staging)
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            stmt.executeUpdate(
                f"DELETE FROM {self.table} WHERE EXISTS (SELECT 1 FROM {staging} s "
                f"WHERE s.caller = {self.table}.caller AND s.month = {self.table}.month)"
            )
            stmt.executeUpdate(f"INSERT INTO {self.table} (caller, month, sum_count) SELECT caller, month, sum_count FROM {staging}")
            conn.commit()
            stmt.executeUpdate(f"DROP TABLE {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()


class CatalogReportTable:
    """The report table as versioned Parquet folders behind one catalog table."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, rows: DataFrame, name: str | None = None,
               namespace: str = "report_tables") -> "CatalogReportTable":
        """A new table under the session's work folder holding ``rows``."""
        name = name or f"tb_month_tel_{uuid.uuid4().hex[:12]}"
        root = fresh_dir(spark, f"report_table/{name}")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{root.rsplit('/', 1)[0]}/_namespace'")
        table = cls(spark, f"{namespace}.{name}", root)
        location = table._new_version(rows)
        spark.sql(f"CREATE TABLE {table.name} ({_ddl()}) USING parquet LOCATION '{location}'")
        return table

    def _new_version(self, rows: DataFrame) -> str:
        location = f"{self.root}/v-{uuid.uuid4().hex}"
        rows.select("caller", "month", "sum_count").write.mode("errorifexists").parquet(location)
        return location

    def _point_to(self, location: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, report: DataFrame) -> None:
        """Add the report rows; existing rows stay as they are."""
        report.select("caller", "month", "sum_count").write.insertInto(self.name, overwrite=False)

    def overwrite(self, report: DataFrame) -> None:
        """Point the table at a new version holding only the report."""
        self._point_to(self._new_version(report))

    def merge(self, report: DataFrame) -> None:
        """Point the table at a new version with the report merged in (see ``merged_content``)."""
        self._point_to(self._new_version(merged_content(report, self.read())))


def _ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MONTHLY.fields)


def report_jdbc_write(report: DataFrame, url: str, table: str = "tb_month_tel", mode: str = "append",
                      properties: dict[str, str] | None = None, batch_size: int = 1000, partitions: int = 8) -> None:
    """Write a monthly report to a database table: ``mode`` is ``append`` (the default), ``overwrite`` or ``merge``.

    ``append`` adds rows as they are, so a rerun adds the report again;
    ``overwrite`` replaces the table's rows; ``merge`` replaces the
    caller-months the report covers in one transaction.
    """
    target = JdbcReportTable(report.sparkSession, url, table, properties, batch_size, partitions)
    actions = {"append": target.append, "overwrite": target.overwrite, "merge": target.merge}
    if mode not in actions:
        raise ValueError(f"mode must be one of {sorted(actions)}, not {mode!r}")
    actions[mode](report)
