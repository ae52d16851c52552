"""The monthly report table (``caller, month, sum_count``) kept in a database.

Earlier runs appended without merging, so the table can hold repeated and
conflicting rows.  These operators audit it, compare it with a fresh report
and compute its content after an append, an overwrite or a merge.  Writing
the content is the sink's job (:mod:`dialtone.sources.report_sink`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["caller", "month"]


def table_duplicates(table: DataFrame) -> DataFrame:
    """Caller-months with more than one row: ``caller, month, rows, counts, max_count``."""
    per_value = table.groupBy("caller", "month", "sum_count").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_value.groupBy(*KEY).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("counts"),
        F.max("sum_count").alias("max_count"),
    )
    return per_key.where(F.col("rows") > 1)


def reconcile(fresh: DataFrame, table: DataFrame) -> DataFrame:
    """Classify each caller-month of a fresh report against the table.

    Columns: ``caller, month, old_count, new_count, status`` with status
    ``added``, ``removed``, ``same`` or ``changed``; the table's largest
    count per caller-month is its old count.
    """
    old = table.groupBy(*KEY).agg(F.max("sum_count").alias("old_count"))
    new = fresh.select(*KEY, F.col("sum_count").alias("new_count"))
    both = old.join(new, KEY, "full_outer")
    status = (
        F.when(F.col("old_count").isNull(), "added")
        .when(F.col("new_count").isNull(), "removed")
        .when(F.col("old_count") == F.col("new_count"), "same")
        .otherwise("changed")
    )
    return both.select(*KEY, "old_count", "new_count", status.alias("status"))


def merged_content(fresh: DataFrame, table: DataFrame) -> DataFrame:
    """The table after merging a fresh report: every fresh row once, plus untouched old rows.

    Old rows whose caller-month the report covers are replaced; the others
    stay unchanged, repeats included.  Merging the same report twice gives
    the same table.
    """
    kept = table.join(fresh.select(*KEY), KEY, "left_anti")
    return fresh.select(*KEY, "sum_count").unionByName(kept.select(*KEY, "sum_count"))


def repaired(table: DataFrame, callers: DataFrame) -> DataFrame:
    """The table with damaged callers restored and repeated rows merged.

    Numbers inserted without quotes lost a leading plus sign and zeros.  A
    caller that is not among the known ``callers`` (column ``caller``, distinct)
    becomes the one known number that looks like it after such a loss; if
    there are several or none it stays.  Later runs saw more calls, so the
    greatest count stays.  Columns: ``caller, month, sum_count, table_rows, restored``.
    """
    cut = F.regexp_replace("caller", r"^\+?0*", "")
    readings = callers.select(F.inline(F.array(
        F.struct(F.col("caller").alias("written"), F.lit(None).cast("string").alias("known"), F.lit(True).alias("exact")),
        F.struct(cut.alias("written"), F.col("caller").alias("known"), F.lit(False).alias("exact")))))
    restorable = readings.groupBy("written").agg(
        F.min("known").alias("known"), F.count("known").alias("n"), F.bool_or("exact").alias("exact")).where("n = 1 AND NOT exact")
    merged = table.groupBy(*KEY).agg(F.max("sum_count").alias("sum_count"), F.count(F.lit(1)).alias("table_rows"))
    found = merged.join(restorable.select(F.col("written").alias("caller"), "known"), "caller", "left")
    return found.groupBy(F.coalesce("known", "caller").alias("caller"), "month").agg(
        F.max("sum_count").alias("sum_count"), F.sum("table_rows").alias("table_rows"), F.bool_or(F.col("known").isNotNull()).alias("restored"))
