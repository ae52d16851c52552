"""Text exports of report rows, one line per row, written by the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_line(*cols: str) -> Column:
    """``(a,b,c)``: the fields joined by commas in parentheses, no quoting or spaces."""
    parts: list[Column] = [F.lit("(")]
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(F.col(c).cast("string"))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def export_lines(df: DataFrame, path: str, *cols: str) -> None:
    """Write each row as one ``(a,b,c)`` text line into the folder ``path``.

    ``cols`` picks and orders the fields; by default every column is written.
    Lines are written by the executors, in no particular order.
    """
    df.select(tuple_line(*(cols or df.columns)).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark, path: str) -> DataFrame:
    """Lines of a text export as a one-column DataFrame ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
