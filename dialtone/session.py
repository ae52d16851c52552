"""A SparkSession configured the way the dialtone jobs expect.

On a cluster, pass the master and a shared ``checkpoint_dir``; the jobs
keep stream checkpoints, iteration tables and report-table versions under
it.  Settings:

* adaptive execution with partition coalescing and skew-join splitting, so
  shuffle partition counts adapt to the data and a hot number's partition
  is split at run time.  ``shuffle_partitions`` is the starting count that
  adaptive execution coalesces down to about ``advisory_partition_mb`` per
  partition; size it for the largest shuffle (input bytes / 128 MB, e.g.
  tens of thousands for 100 TB of messages);
* the RocksDB state store with changelog checkpointing, so streaming
  deduplication state (one entry per distinct call) lives off-heap, spills
  to disk, and each micro-batch checkpoints only the keys it changed;
* UTC as the session zone (the jobs do not depend on it, but timestamps
  then print the way the data is written).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "dialtone", master: str | None = None, checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 2000, advisory_partition_mb: int = 256,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
