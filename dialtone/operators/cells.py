"""The wide-column call store as cells: ``row_key, family, qualifier, value``.

A stored call is the set of cells under one row key.  The ingest path
writes four cells per call: ``caller:caller1``, ``caller:caller2``,
``info:calltime`` and ``info:duration``, all as text.  Values always come
from the cells; the row key is only an address and is never parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.values import duration_seconds, month_of, row_key, salt_bucket
from dialtone.operators.decode import accepted_messages

# The cells of one stored call, as (family, qualifier, output column).
CALL_CELLS = (
    ("caller", "caller1", "caller"),
    ("caller", "caller2", "callee"),
    ("info", "calltime", "calltime"),
    ("info", "duration", "duration"),
)


def _is(family: str, qualifier: str):
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def _call_cells_only(cells: DataFrame) -> DataFrame:
    wanted = None
    for family, qualifier, _ in CALL_CELLS:
        cond = _is(family, qualifier)
        wanted = cond if wanted is None else (wanted | cond)
    return cells.where(wanted)


def scan_cells(cells: DataFrame, require: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per row key: ``row_key, caller, callee, calltime, duration, duration_s``.

    A cell that is absent gives NULL.  One aggregate over the cells, sort
    based so that memory per row key stays constant however many cells it
    holds.  With ``require`` (output columns that must be present), rows
    lacking them are dropped and only the four call cells are read: the
    family and qualifier filter then reaches the Parquet scan.
    """
    source = _call_cells_only(cells) if require else cells
    gathered = source.groupBy("row_key").agg(
        *[F.max(F.when(_is(f, q), F.col("value"))).alias(name) for f, q, name in CALL_CELLS]
    )
    for name in require:
        gathered = gathered.where(F.col(name).isNotNull())
    return gathered.select(
        "row_key", "caller", "callee", "calltime", "duration", duration_seconds("duration").alias("duration_s")
    )


def calls_to_cells(messages: DataFrame) -> DataFrame:
    """The four store cells of every call, latest message winning: ``row_key, family, qualifier, value``.

    Grouping straight on the row key (a function of the call triple) keeps
    this to one shuffle; when different calls share a row key the message
    with the greatest seq supplies all four cells, as a keyed store would.
    """
    acc = accepted_messages(messages).withColumn("row_key", row_key("caller", "callee", "calltime"))
    latest = acc.groupBy("row_key").agg(
        F.max_by(F.struct("caller", "callee", "calltime", "duration"), F.col("seq")).alias("c")
    )
    return records_to_cells(
        latest.select("row_key", "c.*"),
        "row_key",
        [("caller", "caller1", "caller"), ("caller", "caller2", "callee"), ("info", "calltime", "calltime"), ("info", "duration", "duration")],
    )


def records_to_cells(records: DataFrame, key_col: str, mapping: list[tuple[str | None, str | None, str]]) -> DataFrame:
    """Map records to wide-column cells: one row per record and mapped column.

    ``mapping`` lists ``(family, qualifier, column)``; a family of ``None`` is
    ``info``, a qualifier of ``None`` the column's name.  A NULL value gives no cell.
    """
    entries = F.array(
        *[F.struct(F.lit(f or "info").alias("family"), F.lit(q or c).alias("qualifier"), F.col(c).cast("string").alias("value")) for f, q, c in mapping]
    )
    cells = records.select(F.col(key_col).alias("row_key"), F.inline(entries))
    return cells.where(F.col("value").isNotNull())


def incomplete_rows(cells: DataFrame) -> DataFrame:
    """Stored calls lacking an expected cell or holding other cells: ``row_key, missing, extra``.

    ``missing`` lists the absent cells as ``family:qualifier`` in the fixed
    order, ``extra`` counts the other cells.  Integer flags only, so this is
    a hash aggregate.
    """
    flags = [F.max(_is(f, q).cast("int")).alias(f"_{i}") for i, (f, q, _) in enumerate(CALL_CELLS)]
    expected = None
    for f, q, _ in CALL_CELLS:
        cond = _is(f, q)
        expected = cond if expected is None else (expected | cond)
    per_row = cells.groupBy("row_key").agg(*flags, F.sum((~expected).cast("int")).alias("extra"))
    missing = F.concat_ws(
        ",", *[F.when(F.col(f"_{i}") == 0, F.lit(f"{f}:{q}")) for i, (f, q, _) in enumerate(CALL_CELLS)]
    )
    lacking = None
    for i in range(len(CALL_CELLS)):
        cond = F.col(f"_{i}") == 0
        lacking = cond if lacking is None else (lacking | cond)
    return per_row.where(lacking | (F.col("extra") > 0)).select(
        "row_key", missing.alias("missing"), F.col("extra").cast("int").alias("extra")
    )


def stored_calls(cells: DataFrame) -> DataFrame:
    """Stored calls that have a caller, callee and call time: ``row_key, caller, callee, calltime, duration``."""
    scanned = scan_cells(cells, require=("caller", "callee", "calltime"))
    return scanned.select("row_key", "caller", "callee", "calltime", "duration")


def snapshot_monthly_counts(cells: DataFrame) -> DataFrame:
    """Calls per caller per month from the store: ``caller, month, sum_count``.

    Each row key is one call; rows lacking the caller or call time, or with a
    call time under six characters, are left out.
    """
    scanned = scan_cells(cells, require=("caller", "calltime"))
    usable = scanned.where(F.length("calltime") >= 6)
    return usable.groupBy("caller", month_of("calltime").alias("month")).agg(F.count(F.lit(1)).alias("sum_count"))


def merge_messages_into_store(cells: DataFrame, accepted: DataFrame) -> DataFrame:
    """Apply messages to a store snapshot; each call keeps its latest record.

    Columns: ``caller, callee, calltime, duration, duration_s, source, seq``.
    A message beats any stored row and a later message beats an earlier one;
    without messages the stored row stays (greatest row key on ties).  One
    aggregate over the union, ordered by (source rank, seq, row key).
    """
    stored = stored_calls(cells).select(
        "caller", "callee", "calltime", "duration",
        F.lit("store").alias("source"), F.lit(None).cast("bigint").alias("seq"), "row_key",
    )
    msgs = accepted.select(
        "caller", "callee", "calltime", "duration",
        F.lit("message").alias("source"), "seq", F.lit(None).cast("string").alias("row_key"),
    )
    order = F.struct(
        (F.col("source") == "message").cast("int"),
        F.coalesce("seq", F.lit(-(2 ** 63))),
        F.coalesce("row_key", F.lit("")),
    )
    merged = stored.unionByName(msgs).groupBy("caller", "callee", "calltime").agg(
        F.max_by(F.struct("duration", "source", "seq"), order).alias("w")
    )
    return merged.select(
        "caller", "callee", "calltime", "w.duration", duration_seconds("w.duration").alias("duration_s"), "w.source", "w.seq"
    )


def snapshot_drift(cells: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare the store snapshot with a keyed call table: ``caller, callee, calltime, store_duration, call_duration, status``.

    One row per call triple in either: ``missing`` (only in the calls),
    ``store_only`` (only in the store), ``stale`` (durations differ) or
    ``equal``.  Stored rows need a caller, callee and call time; of several
    stored rows for one triple the greatest row key counts.
    """
    stored = stored_calls(cells).groupBy("caller", "callee", "calltime").agg(
        F.max_by("duration", "row_key").alias("store_duration")
    )
    keyed = calls.select("caller", "callee", "calltime", F.col("duration").alias("call_duration"), F.lit(True).alias("_in_calls"))
    both = stored.withColumn("_in_store", F.lit(True)).join(keyed, ["caller", "callee", "calltime"], "full_outer")
    status = (
        F.when(F.col("_in_store").isNull(), "missing")
        .when(F.col("_in_calls").isNull(), "store_only")
        .when(F.col("store_duration").eqNullSafe(F.col("call_duration")), "equal")
        .otherwise("stale")
    )
    return both.select("caller", "callee", "calltime", "store_duration", "call_duration", status.alias("status"))


def without_subscribers(cells: DataFrame, numbers: DataFrame) -> DataFrame:
    """The cells of all calls that involve none of the numbers in ``tel``, unchanged.

    A call involves the numbers in its caller and callee cells and, as cells
    may be missing, the parts of its row key between hyphens.
    """
    calls = scan_cells(cells).select("row_key", F.explode(F.concat(F.split("row_key", "-"), F.array("caller", "callee"))).alias("tel"))
    erased = calls.join(numbers.select("tel").distinct(), "tel", "left_semi").select("row_key").distinct()
    return cells.join(erased, "row_key", "left_anti").select(*cells.columns)


def salted_row_keys(cells: DataFrame, buckets: int = 6) -> DataFrame:
    """Each stored call's key in the salted layout: ``row_key, salt, salted_key, reason``.

    The salted key is ``salt_caller_calltime_callee`` and so begins with the
    range of its subscriber-month.  ``reason`` says why a call has none.
    """
    calls = scan_cells(cells)
    reason = F.coalesce(
        *[F.when(F.col(name).isNull(), F.lit(f"no_{name}")) for name in ("caller", "callee", "calltime")],
        F.when(F.length("calltime") < 6, F.lit("short_calltime")))
    salt = F.when(reason.isNull(), salt_bucket("caller", month_of("calltime"), buckets))
    key = F.concat(F.col("salt").cast("string"), *[x for name in ("caller", "calltime", "callee") for x in (F.lit("_"), F.col(name))])
    return calls.select("*", salt.alias("salt"), reason.alias("reason")).select("row_key", "salt", key.alias("salted_key"), "reason")


def rekeyed(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """The cells under their salted keys, with ``salt``; of calls that get the same key the greatest old key stays."""
    kept = keys.where("reason IS NULL").groupBy("salt", "salted_key").agg(F.max("row_key").alias("row_key"))
    return cells.join(kept, "row_key").select(F.col("salted_key").alias("row_key"), "family", "qualifier", "value", "salt")
