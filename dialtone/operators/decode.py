"""Validate raw call messages: split the log into accepted calls and rejects.

Both outputs are narrow projections of the message log (no shuffle), so they
pipeline into whatever aggregation follows.  Only ``seq``, ``value`` and the
columns a caller asks to keep are read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.values import call_timestamp, duration_seconds, month_of
from dialtone.functions.wire import parse_wire, reject_reason


def parsed_once(value: str):
    """The parsed wire struct of ``value``, computed exactly once per row.

    A filter on fields of a parsed column would otherwise be pushed below
    the projection that parses, with the parse copied into every condition
    (once per field tested).  Producing the struct from a one-element
    ``explode`` keeps it a generated column, which filters cannot be pushed
    through.
    """
    return F.explode(F.array(parse_wire(value)))


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = (), order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Every message with its wire fields and reject reason (NULL when accepted).

    Columns: those that ``order`` the messages, ``caller``, ``callee``,
    ``calltime``, ``duration``, ``reason`` plus the columns named in ``keep``.
    """
    parsed = messages.select(*order, *keep, parsed_once("value").alias("_w"))
    w = F.col("_w")
    return parsed.select(
        *order,
        *keep,
        w["call1"].alias("caller"),
        w["call2"].alias("callee"),
        w["calltime"].alias("calltime"),
        w["duration"].alias("duration"),
        reject_reason(w).alias("reason"),
    )


def accepted_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages that become calls: ``seq, caller, callee, calltime, duration`` (+ ``keep``).

    Redelivered copies are still present; the keyed operators collapse them.
    """
    return classify_messages(messages, keep).where(F.col("reason").isNull()).drop("reason")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The ingest quarantine: one row per distinct rejected ``seq`` with its reason.

    Redelivered rows are byte-for-byte copies, so ``distinct`` on the
    projected row equals deduplication by ``seq``; it runs as a hash
    aggregate with map-side combining, so a message delivered many times
    crosses the shuffle once per map task at most.
    """
    parsed = messages.select("seq", "value", parsed_once("value").alias("_w"))
    reasons = parsed.select("seq", "value", reject_reason(F.col("_w")).alias("reason"))
    return reasons.where(F.col("reason").isNotNull()).distinct()


def typed_calls(calls: DataFrame) -> DataFrame:
    """Add the typed columns of a call: ``duration_s``, ``call_ts`` and ``month``.

    Never drops a row: a call on 30 February keeps its month text and gets a
    NULL ``call_ts``.
    """
    return calls.withColumns(
        {
            "duration_s": duration_seconds("duration"),
            "call_ts": call_timestamp("calltime"),
            "month": month_of("calltime"),
        }
    )
