"""The keyed call table written as a salted, month-partitioned Parquet table.

Within a month, a subscriber's calls share one salt bucket and different
subscribers spread over the buckets, so a lookup for one subscriber-month
reads one folder.  ``buckets`` sets the write parallelism of a month; raise
it for large tables, and read the table back with the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialtone.functions.values import month_of, row_key, salt_bucket

SALTED_CALLS = T.StructType(
    [
        T.StructField("caller", T.StringType(), True),
        T.StructField("callee", T.StringType(), True),
        T.StructField("calltime", T.StringType(), True),
        T.StructField("duration_s", T.IntegerType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("row_key", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("salt", T.IntegerType(), True),
    ]
)


RECEIVED_CALLS = T.StructType([f for f in SALTED_CALLS.fields if f.name not in ("seq", "row_key")])


def salted_layout(calls: DataFrame, buckets: int = 6) -> DataFrame:
    """Add ``month``, ``salt`` and ``row_key`` to keyed calls."""
    with_month = calls.withColumn("month", month_of("calltime"))
    return with_month.withColumns(
        {"salt": salt_bucket("caller", "month", buckets), "row_key": row_key("caller", "callee", "calltime")}
    )


def write_salted(calls: DataFrame, path: str, buckets: int = 6) -> None:
    """Write keyed calls to ``path`` partitioned by ``month`` and ``salt``.

    Rows are range-partitioned on (month, salt, caller, calltime): each task
    writes a contiguous key range, so it touches one or a few partition
    folders, a large folder (or one busy subscriber) is split across tasks
    instead of landing in one, and files are sorted by caller and call time
    so Parquet min/max statistics let a lookup skip row groups.
    """
    laid = salted_layout(calls, buckets).select(*[f.name for f in SALTED_CALLS.fields])
    (
        laid.repartitionByRange("month", "salt", "caller", "calltime")
        .sortWithinPartitions("month", "salt", "caller", "calltime")
        .write.mode("errorifexists")
        .partitionBy("month", "salt")
        .parquet(path)
    )


def write_received_index(calls: DataFrame, path: str, buckets: int = 6) -> None:
    """Write an index of received calls beside a salted table, whose order only helps to find a caller's calls.

    It holds the calls again, in folders by month and the callee's salt and
    ordered by callee, so a lookup is answered from it alone.
    """
    laid = calls.withColumn("month", month_of("calltime")).withColumn("salt", salt_bucket("callee", "month", buckets))
    order = ("month", "salt", "callee", "calltime")
    laid.select(*RECEIVED_CALLS.names).repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("month", "salt").parquet(path)


def read_received_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECEIVED_CALLS).parquet(path)


def rebuild_table(spark: SparkSession, calls: DataFrame, namespace: str, table: str, path: str, buckets: int = 6) -> DataFrame:
    """Create the namespace if missing, write a new salted table and point ``namespace.table`` at it.

    An existing table of that name is replaced: its catalog entry is dropped
    and recreated over the new files, which live in a folder of their own,
    so the old files stay untouched and readable.  Only tables over external
    folders are replaced this way; dropping a managed table would delete its
    files, so that is refused.
    """
    write_salted(calls, path, buckets)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{path.rsplit('/', 1)[0]}/_namespace'")
    name = f"{namespace}.{table}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; refusing to drop it and its files")
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALTED_CALLS.fields)
    spark.sql(
        f"CREATE TABLE {namespace}.{table} ({cols}) USING parquet PARTITIONED BY (month, salt) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(f"{namespace}.{table}")
    return spark.table(f"{namespace}.{table}")


def read_salted(spark: SparkSession, path: str) -> DataFrame:
    """Read a salted table with its schema stated, so ``month`` stays text (``201801``, not an int)."""
    return spark.read.schema(SALTED_CALLS).parquet(path).withColumn("salt", F.col("salt").cast("int"))
