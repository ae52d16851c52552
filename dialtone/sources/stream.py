"""The call message stream as a streaming DataFrame with the message-log schema.

Two sources produce the same columns (``seq, kafka_partition, kafka_offset,
publish_ts, value``):

* :func:`file_message_stream` tails a folder (or one file) of Parquet message
  files, as landed by a topic archiver or used in tests.
* :func:`kafka_message_stream` reads the topic itself.  It needs the
  ``spark-sql-kafka`` package on the classpath.  A position in the message
  key becomes ``seq``; records without keys have none and go to
  :func:`dialtone.streaming.jobs.ingest_topic`, which follows the topic's order.

Both are read with an explicit schema and offsets kept in the query
checkpoint, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.sources.tables import MESSAGES


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet message files under ``path`` (a folder, or a single file)."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        # A file stream lists a folder; a one-file pattern with the parent as base reads just that file.
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "calllog",
                         starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Stream the call topic from Kafka in the message-log schema.

    ``starting_offsets`` applies to the first start only; later starts resume
    from the checkpoint.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**(options or {}))
        .load()
    )
    return topic_records(raw)


def topic_records(raw: DataFrame) -> DataFrame:
    """Kafka's own columns as those of the message log; ``seq`` is NULL for a record without a numeric key."""
    return raw.select(
        F.col("key").cast("string").try_cast("bigint").alias("seq"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("publish_ts"),
        F.col("value").cast("string").alias("value"),
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send one unkeyed message per row of ``value`` to a Kafka topic (batch write)."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
