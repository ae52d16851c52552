"""The keyed call table: one row per (caller, callee, calltime), latest message wins.

The store the calls land in is keyed by the call triple, so a later message
for the same triple replaces the earlier one.  Two forms are offered:

* :func:`call_keys` keeps only the triple.  Reports that count calls need
  nothing else, and a payload-free aggregate runs as a hash aggregate with
  map-side combining, so replays and redeliveries collapse before the shuffle.
* :func:`latest_calls` also carries the winning message's duration and seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialtone.functions.values import duration_seconds
from dialtone.operators.decode import accepted_messages

CALL_KEY = ("caller", "callee", "calltime")


def call_keys(messages: DataFrame) -> DataFrame:
    """Distinct call triples of the accepted messages: ``caller, callee, calltime``."""
    return accepted_messages(messages).select(*CALL_KEY).distinct()


def upsert_calls(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Reduce accepted messages to one row per call triple, greatest ``seq`` winning.

    The winner's duration wins even when smaller; rows repeated with the same
    ``seq`` are copies and change nothing, and applying any subset of the
    messages again gives the same table, in any order.  With ``existing`` (a
    keyed call table from an earlier run) the messages are applied on top of
    it: a replayed older message never replaces a newer stored row.
    Columns: ``caller, callee, calltime, duration, duration_s, seq``.
    """
    rows = accepted.select(*CALL_KEY, "duration", "seq")
    if existing is not None:
        rows = rows.unionByName(existing.select(*CALL_KEY, "duration", "seq"))
    # Few messages repeat a call, so combining them before the shuffle too would only sort them twice.
    reduced = rows.repartition(*CALL_KEY).groupBy(*CALL_KEY).agg(
        F.max_by(F.col("duration"), F.col("seq")).alias("duration"),
        F.max("seq").alias("seq"),
    )
    return reduced.select(*CALL_KEY, "duration", duration_seconds("duration").alias("duration_s"), "seq")


def latest_calls(messages: DataFrame) -> DataFrame:
    """The keyed call table of a message log (see :func:`upsert_calls`)."""
    return upsert_calls(accepted_messages(messages))


def call_versions(messages: DataFrame) -> DataFrame:
    """Every duration each call has had: ``caller, callee, calltime, version, duration, valid_from, valid_to``.

    A message begins a version when its duration differs from that of the
    message before it, so redeliveries and replays begin none.  The last
    version has no ``valid_to``.
    """
    in_order = Window.partitionBy(*CALL_KEY).orderBy("seq")
    accepted = accepted_messages(messages, keep=("publish_ts",))
    begun = accepted.withColumn("_before", F.lag("duration").over(in_order)).where("_before IS NULL OR _before != duration")
    return begun.select(
        *CALL_KEY, F.row_number().over(in_order).alias("version"), "duration",
        F.col("publish_ts").alias("valid_from"), F.lead("publish_ts").over(in_order).alias("valid_to"),
    )
