"""Readers for the call-record tables, each with an explicit schema.

Explicit schemas keep Spark from sampling files to infer types and make a
missing or retyped column fail at read time instead of deep inside a job.
Only the columns a job selects are read: Parquet column pruning and filter
pushdown apply to everything returned here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("publish_ts", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

CONTACT_LINES = T.StructType(
    [T.StructField("line_no", T.LongType(), True), T.StructField("line", T.StringType(), True)]
)

CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType(), True),
        T.StructField("family", T.StringType(), True),
        T.StructField("qualifier", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("tel", T.StringType(), True),
        T.StructField("start_time", T.StringType(), True),
        T.StructField("end_time", T.StringType(), True),
    ]
)

MONTHLY = T.StructType(
    [
        T.StructField("caller", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("sum_count", T.LongType(), True),
    ]
)

SCHEMAS = {
    "call_messages": MESSAGES,
    "contact_lines": CONTACT_LINES,
    "call_cells": CELLS,
    "lookup_requests": REQUESTS,
    "tb_month_tel": MONTHLY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the call-record tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_messages")


def read_contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_lines")


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_cells")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def read_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tb_month_tel")
