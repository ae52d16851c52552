"""The contact directory: raw ``tel<TAB>name`` lines parsed into entries.

A line is an entry when, after dropping one trailing carriage return, its
tab-separated first and second fields are both non-empty.  Fields are kept
exactly as written (no trimming or unquoting; a byte-order mark stays part
of the number) and fields after the second are ignored.  A bad line never
stops the lines after it: it goes to the rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Full-width forms of the printable ASCII characters, and those characters.
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
ASCII = "".join(map(chr, range(0x21, 0x7F)))

NO_TEL = "no_tel"
NO_NAME = "no_name"


def _fields(line: Column) -> tuple[Column, Column, Column]:
    text = F.regexp_replace(line, r"\r\z", "")
    parts = F.split(text, "\t", -1)
    return F.get(parts, 0), F.get(parts, 1), F.size(parts) >= 2


def _reason(line: Column) -> Column:
    first, second, has_tab = _fields(line)
    return (
        F.when(first == "", F.lit(NO_TEL))
        .when(~has_tab, F.lit(NO_NAME))
        .when(second == "", F.lit(NO_NAME))
    )


def contacts_load(lines: DataFrame) -> DataFrame:
    """Directory entries: ``line_no, tel, name``; repeated lines and numbers each keep their row."""
    first, second, _ = _fields(F.col("line"))
    return lines.where(_reason(F.col("line")).isNull()).select("line_no", first.alias("tel"), second.alias("name"))


def contacts_rejects(lines: DataFrame) -> DataFrame:
    """Directory lines that give no number and name: ``line_no, line, reason``.

    With :func:`contacts_load` every line appears exactly once.
    """
    return lines.select("line_no", "line", _reason(F.col("line")).alias("reason")).where(F.col("reason").isNotNull())


def directory_names(entries: DataFrame) -> DataFrame:
    """One name per number, from its entry with the smallest ``line_no``: ``tel, name``."""
    return entries.groupBy("tel").agg(F.min_by("name", "line_no").alias("name"))


def duplicate_numbers(entries: DataFrame) -> DataFrame:
    """Numbers listed more than once: ``tel, entries, names, first_line_no``.

    Distinct names are counted in two aggregation steps (per number and
    name, then per number) so a number listed very often is combined map-side.
    """
    per_name = entries.groupBy("tel", "name").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"))
    per_tel = per_name.groupBy("tel").agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("names"),
        F.min("first").alias("first_line_no"),
    )
    return per_tel.where(F.col("entries") >= 2)


def calls_with_names(keys: DataFrame, entries: DataFrame) -> DataFrame:
    """Every call with the directory names of both parties (NULL when unlisted).

    Columns: ``caller, callee, calltime, caller_name, callee_name``.  The
    directory side is one row per number; adaptive execution broadcasts it
    when its measured size is small and otherwise splits skewed caller
    partitions of the sort-merge join.
    """
    names = directory_names(entries)
    by_caller = names.select(F.col("tel").alias("caller"), F.col("name").alias("caller_name"))
    by_callee = names.select(F.col("tel").alias("callee"), F.col("name").alias("callee_name"))
    return (
        keys.join(by_caller, "caller", "left")
        .join(by_callee, "callee", "left")
        .select("caller", "callee", "calltime", "caller_name", "callee_name")
    )


def unknown_numbers(roles: DataFrame, entries: DataFrame) -> DataFrame:
    """Numbers in the calls that the directory does not list: ``tel, calls_made, calls_received``."""
    listed = entries.select("tel").distinct()
    return roles.join(listed, "tel", "left_anti")


def inactive_contacts(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Listed numbers that never made or received a call: ``tel, entries``."""
    active = keys.select(F.explode(F.array("caller", "callee")).alias("tel")).distinct()
    listed = entries.groupBy("tel").agg(F.count(F.lit(1)).alias("entries"))
    return listed.join(active, "tel", "left_anti")


def plain_number(spelling: Column) -> Column:
    """A number without white space, byte-order marks, full-width characters and a leading ``+86``."""
    return F.regexp_replace(F.translate(F.regexp_replace(spelling, r"(?U)[\s\x{FEFF}]", ""), FULL_WIDTH, ASCII), r"^\+86", "")


def number_spellings(keys: DataFrame, entries: DataFrame) -> DataFrame:
    """Numbers written in several ways: ``number, spelling, calls_made, calls_received, entries``, one row per spelling."""
    roles = F.array(F.struct(F.col("caller").alias("spelling"), F.lit(1).alias("made"), F.lit(0).alias("received"), F.lit(0).alias("listed")),
                    F.struct(F.col("callee").alias("spelling"), F.lit(0).alias("made"), F.lit(1).alias("received"), F.lit(0).alias("listed")))
    listed = entries.select(F.col("tel").alias("spelling"), F.lit(0).alias("made"), F.lit(0).alias("received"), F.lit(1).alias("listed"))
    counts = keys.select(F.inline(roles)).unionByName(listed).groupBy("spelling").agg(
        F.sum("made").alias("calls_made"), F.sum("received").alias("calls_received"), F.sum("listed").alias("entries"))
    numbered = counts.withColumn("number", plain_number(F.col("spelling")))
    ways = numbered.withColumn("_ways", F.count(F.lit(1)).over(Window.partitionBy("number")))
    return ways.where("_ways > 1").select("number", "spelling", "calls_made", "calls_received", "entries")
