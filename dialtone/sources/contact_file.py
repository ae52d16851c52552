"""Reading a raw contact directory export: UTF-8 text, one ``tel<TAB>name`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_contact_file(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a directory export as ``line_no, line``.

    Only ``\\n`` ends a line, so a trailing carriage return stays in the line
    (the parser drops it).  A byte-order mark at the very start of a file is
    an encoding marker and is dropped by the line reader.  ``line_no``
    increases in file order and is unique; it is not consecutive, since each
    input split numbers its own range.
    """
    lines = spark.read.option("lineSep", "\n").option("wholetext", "false").text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
