"""Preference examples: a shared prompt and two completions, from pairs of conversations.

A chosen and a rejected conversation begin with the same turns.  Their longest
common prefix is rendered once as the prompt; what follows in either becomes a
completion, split into segments that say whether the model is trained on them:
the assistant's words are, everything else is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    """The text with markers broken up, so that it can neither open nor close a turn."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _harmless(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_harmless(turn["text"]), F.lit(f"{CLOSE}\n"))


def _segments(turns: Column) -> Column:
    def parts(turn: Column) -> Column:
        return F.array(
            F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
            F.struct(_body(turn).alias("text"), (turn["role"] == "assistant").alias("trained")))

    return F.flatten(F.transform(turns, parts))


def preference_examples(turns: DataFrame) -> DataFrame:
    """``pair_id, prompt, chosen, rejected`` from rows of ``pair_id, side, turn, role, text``: one row for each pair.

    ``side`` is ``chosen`` or ``rejected``.  ``prompt`` is text; the completions
    are arrays of ``text, trained``.

    Rows without a pair, turn number or known side have no place and are left
    out.  A NULL role is rendered as ``unknown``, a NULL text as empty.
    Repeated rows count once; several texts under one turn number are put in
    order of role and text.  Identical conversations give a prompt and two
    empty completions; where one side is missing or ends first, its completion
    is empty.
    """
    said = F.struct(F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = turns.where("pair_id IS NOT NULL AND turn IS NOT NULL AND side IN ('chosen', 'rejected')")
    both = placed.groupBy("pair_id", "turn").agg(*(
        F.array_sort(F.collect_set(F.when(F.col("side") == side, said))).alias(side) for side in ("chosen", "rejected")))
    pairs = both.groupBy("pair_id").agg(F.array_sort(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"))
    differs = F.array_position(F.transform("turns", lambda t: t["chosen"] != t["rejected"]), True)
    common = F.when(differs > 0, differs - 1).otherwise(F.size("turns")).cast("int")
    pairs = pairs.select("pair_id", F.slice("turns", F.lit(1), common).alias("prompt"), F.slice("turns", common + 1, F.size("turns")).alias("rest"))

    def side(turns: str, name: str) -> Column:
        return F.flatten(F.transform(turns, lambda t: t[name]))

    return pairs.select(
        "pair_id", F.array_join(F.transform(side("prompt", "chosen"), lambda t: F.concat(_header(t), _body(t))), "").alias("prompt"),
        _segments(side("rest", "chosen")).alias("chosen"), _segments(side("rest", "rejected")).alias("rejected"))
