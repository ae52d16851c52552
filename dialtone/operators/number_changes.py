"""Subscribers who changed their number.

A new number belongs to the subscriber of an old one if the old one falls
silent as the new one starts and both call the same people.  Contacts weigh by
rarity: sharing the speaking clock says nothing, sharing a grandmother a lot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.values import call_timestamp, epoch_seconds_utc
from dialtone.sources.workspace import materialize

DAY = 86_400
#: A number counts as silent, or as new, if it made no call in so many days at the end, or start, of the log.
QUIET_DAYS = 30
#: The new number starts at most so long before and after the old one's last call.
OVERLAP_DAYS, GAP_DAYS = 3, 45
#: A match needs a shared contact whom no more numbers than this call: contacts of many never prove it by themselves.
FEW = 50
SHARED_CONTACTS = 3
LIKENESS = 0.4


def _active_spans(calls: DataFrame) -> DataFrame:
    """``tel, first_call, last_call`` in seconds, and whether a number is ``gone`` before the log's end or ``new`` after its start."""
    spans = calls.groupBy(F.col("caller").alias("tel")).agg(F.min("at").alias("first_call"), F.max("at").alias("last_call"))
    # A few calls with impossible years must not stretch the log.
    bounds = calls.agg(F.percentile_approx("at", F.array(F.lit(0.001), F.lit(0.999)), 10_000).alias("b")).first()["b"]
    start, end = bounds or (0, 0)
    return spans.select("*", (F.col("last_call") < end - QUIET_DAYS * DAY).alias("gone"), (F.col("first_call") > start + QUIET_DAYS * DAY).alias("new"))


def number_changes(call_keys: DataFrame) -> DataFrame:
    """``old_tel, new_tel, last_call, first_call, shared_contacts, likeness`` from ``caller, callee, calltime``.

    ``likeness`` is the weight of the contacts both numbers called, as a share
    of the weight of those either did.  A contact's weight is the logarithm of
    how many times more numbers there are than call it.  Only a contact of few
    numbers leads to a pair, so a number that everybody calls makes none.

    Calls without a valid time and self calls play no part.  An old number may
    match several new ones.
    """
    spark = call_keys.sparkSession
    calls = call_keys.select("caller", "callee", epoch_seconds_utc(call_timestamp("calltime")).alias("at")).where("at IS NOT NULL AND caller != callee")
    # One row for each pair holds all that is needed of its calls.
    calls = materialize(spark, calls.groupBy("caller", "callee").agg(F.min("at").alias("first"), F.max("at").alias("last")), "number_changes/pairs")
    spans = materialize(spark, _active_spans(calls.select("caller", F.explode(F.array("first", "last")).alias("at"))), "number_changes/spans")
    callers = spans.count()
    known_by = calls.groupBy("callee").agg(F.count(F.lit(1)).alias("known_by"))
    # Only numbers that can be the old or the new one of a match.
    contacts = calls.select(F.col("caller").alias("tel"), "callee").join(spans.where("gone OR new"), "tel").join(known_by, "callee").select(
        "tel", "callee", "known_by", "first_call", "last_call", "gone", "new", F.log((callers + 1) / F.col("known_by")).alias("weight"))
    contacts = materialize(spark, contacts, "number_changes/contacts")

    rare = contacts.where(F.col("known_by") <= FEW)
    old = rare.where("gone").select("callee", F.col("tel").alias("old_tel"), "last_call")
    new = rare.where("new").select("callee", F.col("tel").alias("new_tel"), "first_call")
    pairs = old.join(new, "callee").where(
        (F.col("old_tel") != F.col("new_tel")) & (F.col("first_call") - F.col("last_call")).between(-OVERLAP_DAYS * DAY, GAP_DAYS * DAY)).select(
        "old_tel", "new_tel", "last_call", "first_call").distinct()
    pairs = materialize(spark, pairs, "number_changes/candidates")

    total = contacts.groupBy("tel").agg(F.sum("weight").alias("total"))
    shared = pairs.join(contacts.select(F.col("tel").alias("old_tel"), "callee", "weight"), "old_tel").join(
        contacts.select(F.col("tel").alias("new_tel"), "callee"), ["new_tel", "callee"]).groupBy("old_tel", "new_tel", "last_call", "first_call").agg(
        F.count(F.lit(1)).alias("shared_contacts"), F.sum("weight").alias("shared"))
    either = F.col("old_total") + F.col("new_total") - F.col("shared")
    found = shared.join(total.select(F.col("tel").alias("old_tel"), F.col("total").alias("old_total")), "old_tel").join(
        total.select(F.col("tel").alias("new_tel"), F.col("total").alias("new_total")), "new_tel").withColumn("likeness", F.col("shared") / either)

    def moment(seconds: str):
        return F.timestamp_seconds(seconds).cast("timestamp_ntz").alias(seconds)

    return found.where((F.col("shared_contacts") >= SHARED_CONTACTS) & (F.col("likeness") >= LIKENESS)).select(
        "old_tel", "new_tel", moment("last_call"), moment("first_call"), "shared_contacts", "likeness")
