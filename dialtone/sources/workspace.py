"""Where jobs keep the files they write: stream logs, checkpoints, table versions.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` so that any executor, and a restarted driver, can
read it.  Each run takes a fresh sub-folder; nothing here ever deletes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    where neither is set, a folder in the session's warehouse, which every
    executor reaches as well.
    """
    root = spark.conf.get(_ROOT_KEY, None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/dialtone/{purpose}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan once: the
    write job is the only job, and the files outlive any executor.
    """
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a metadata call on the driver)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the Parquet files under ``path`` with ``schema``; an absent folder reads as no rows."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def newest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The greatest ``n`` of the finished folders ``<path>_snapshots/through=<n>`` (a metadata call on the driver)."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}_snapshots/through=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=None)
