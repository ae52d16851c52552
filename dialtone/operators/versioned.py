"""The salted call table kept current by rewriting only the folders that new messages change.

``<root>/calls/version=<v>/month=<m>/salt=<s>`` holds the folders written for
version v, and ``<root>/manifests/<v>`` says which folder of which version is
the current one for each month and salt.  A version exists once its manifest
is complete, so readers of an earlier one are undisturbed while the next is
written, and a run that fails leaves only files that nobody reads.  Nothing is
ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialtone.operators.calls import CALL_KEY, upsert_calls
from dialtone.operators.store import salted_layout
from dialtone.sources.workspace import materialize

FOLDER = ("month", "salt")
MANIFEST = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("salt", T.IntegerType()), T.StructField("folder_version", T.StringType()),
    T.StructField("calls", T.LongType())])
CALLS = T.StructType([
    *(T.StructField(c, T.StringType()) for c in (*CALL_KEY, "duration")), T.StructField("duration_s", T.IntegerType()),
    T.StructField("seq", T.LongType()), T.StructField("version", T.StringType()), T.StructField("month", T.StringType()),
    T.StructField("salt", T.IntegerType())])


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version, if there is one (a metadata call on the driver)."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/manifests/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((f.getPath().getParent().getName() for f in found or []), default=None)


def manifest(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """``month, salt, folder_version, calls`` for each folder of a version, by default the current one."""
    version = version or current_version(spark, root)
    return spark.read.schema(MANIFEST).parquet(f"{root}/manifests/{version}") if version else spark.createDataFrame([], MANIFEST)


def _folders(spark: SparkSession, root: str, chosen: DataFrame) -> DataFrame:
    """The calls in the chosen folders of a manifest; no other folder is read."""
    # One name for each month and salt, compared with the folders' names when the query is planned.
    names = [r["name"] for r in chosen.select(F.concat_ws("/", "folder_version", "month", "salt").alias("name")).collect()]
    if not names:
        return spark.createDataFrame([], CALLS)
    return spark.read.schema(CALLS).parquet(f"{root}/calls").where(F.concat_ws("/", "version", "month", "salt").isin(names))


def read_versioned(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The keyed call table as of a version: ``caller, callee, calltime, duration, duration_s, seq, month, salt``."""
    return _folders(spark, root, manifest(spark, root, version)).drop("version")


def add_messages(spark: SparkSession, root: str, accepted: DataFrame, buckets: int = 6) -> str | None:
    """Apply accepted messages to the table and return its current version.

    A folder changes if a message is kept that was not there before: the first
    of its call, or one with a greater ``seq``.  Changed folders are written
    anew; if there are none, as when messages are added again, no version is
    made.
    """
    before = current_version(spark, root)
    old = manifest(spark, root, before)
    calls = materialize(spark, salted_layout(upsert_calls(accepted), buckets).drop("row_key"), "versioned/new")
    touched = calls.select(*FOLDER).distinct()
    stored = _folders(spark, root, old.join(touched, list(FOLDER), "left_semi")).drop("version")
    kept = stored.select(*CALL_KEY, F.col("seq").alias("stored_seq"))
    news = materialize(spark, calls.join(kept, list(CALL_KEY), "left").where("stored_seq IS NULL OR seq > stored_seq").drop("stored_seq"), "versioned/news")
    changed = materialize(spark, news.select(*FOLDER).distinct(), "versioned/changed")
    if changed.isEmpty():
        return before

    # Numbered in order; the rest of the name keeps apart what a failed run has left.
    version = f"{int(before.split('-')[0]) + 1 if before else 1:08d}-{uuid.uuid4().hex[:8]}"
    rows = stored.join(changed, list(FOLDER), "left_semi").join(news, list(CALL_KEY), "left_anti").unionByName(news)
    rows = rows.repartitionByRange(*FOLDER, "caller", "calltime").sortWithinPartitions(*FOLDER, "caller", "calltime")
    rows.write.partitionBy(*FOLDER).parquet(f"{root}/calls/version={version}")
    written = spark.read.schema(CALLS).parquet(f"{root}/calls").where(F.col("version") == version)
    written = written.groupBy(*FOLDER).agg(F.lit(version).alias("folder_version"), F.count(F.lit(1)).alias("calls"))
    old.join(changed, list(FOLDER), "left_anti").unionByName(written).coalesce(1).write.parquet(f"{root}/manifests/{version}")
    return version
