"""How many rows Python takes at once."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextlib.contextmanager
def few_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python only so many rows at a time in the jobs run inside, for rows that hold whole texts or sets."""
    before = spark.conf.get(SETTING)
    spark.conf.set(SETTING, rows)
    try:
        yield
    finally:
        spark.conf.set(SETTING, before)
