"""Decoding of the JSON call messages carried by the call topic.

A message is accepted when its value is a JSON object holding the four
fields ``call1``, ``call2``, ``calltime`` and ``duration``, none of them JSON
null, and a call time of at least six characters.  JSON numbers are read as
their literal text, escapes are decoded and extra keys are ignored.  The
first failing check names the reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialtone.functions.values import col_

# The four fields of a wire call record, all text.
WIRE_FIELDS = ("call1", "call2", "calltime", "duration")

# Reject reasons, in the order they are checked.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
SHORT_CALLTIME = "short_calltime"
REJECT_REASONS = (MALFORMED, MISSING_FIELD, SHORT_CALLTIME)

_WIRE_STRUCT = ", ".join(f"{name}: string" for name in WIRE_FIELDS)

# A field holding a bare JSON number; its digits are kept by quoting them before the text is parsed.
_BARE_NUMBER = (
    r'("(?:' + "|".join(WIRE_FIELDS) + r')"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)

# The message as the topic's producer writes it: the four fields in order, no escapes and nothing else.
_PLAIN = r"\A\{" + ",".join(rf'"{name}":"[^"\\\x00-\x1F]*"' for name in WIRE_FIELDS) + r"\}\z"

# Strict JSON: no single quotes, no NaN/Infinity tokens, no comments.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


def _enclosed(value: Column) -> Column:
    """The value as the only element of a list, followed by a mark that a parser reaches only if the value is whole JSON.

    Spark's parser stops after the first JSON value and would ignore text behind it.
    """
    return F.concat(F.lit('{"m":['), value, F.lit('],"end":1}'))


def _closes_no_list(value: Column) -> Column:
    """Whether the value is JSON outside a list too.

    Text that closes the list it is put in, and opens another, is not.  Only values with a closing bracket are parsed for it.
    """
    outside = F.from_json(F.concat(F.lit('{"m":'), value, F.lit(',"end":1}')), "end int", _JSON_OPTIONS)
    return ~F.contains(value, F.lit("]")) | F.coalesce(outside["end"] == 1, F.lit(False))


def _only_element(parsed: Column, value: Column) -> Column:
    # A lambda variable, so that the parse is written, and run, once.
    return F.element_at(F.transform(F.array(parsed), lambda p: F.when(
        (p["end"] == 1) & (F.size(p["m"]) == 1) & _closes_no_list(value), p["m"][0])), 1)


def parse_wire(value: Column | str) -> Column:
    """Parse a message value into ``struct<call1, call2, calltime, duration>``.

    The struct is NULL for a NULL or empty value, for text that is not JSON,
    has anything after the JSON value, or is not an object (``null``, ``[]``,
    ``"x"``).  Messages in the producer's own form are cut at their quotes,
    which takes a fraction of the time; all others go through the JSON parser.
    """
    value = col_(value)
    quoted = F.regexp_replace(value, _BARE_NUMBER, '$1"$2"')
    parsed = _only_element(F.from_json(_enclosed(quoted), f"m array<struct<{_WIRE_STRUCT}>>, end int", _JSON_OPTIONS), value)
    cut = [F.substring_index(F.substring_index(value, '"', 4 * n), '"', -1).alias(name) for n, name in enumerate(WIRE_FIELDS, 1)]
    return F.when(value.rlike(_PLAIN), F.struct(*cut)).otherwise(parsed)


def reject_reason(parsed: Column) -> Column:
    """The first reason a parsed message cannot become a call, or NULL when it can."""
    missing = None
    for name in WIRE_FIELDS:
        cond = parsed[name].isNull()
        missing = cond if missing is None else (missing | cond)
    return (
        F.when(parsed.isNull(), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(F.length(parsed["calltime"]) < 6, F.lit(SHORT_CALLTIME))
    )


def json_members(value: Column | str) -> Column:
    """Top-level members of a JSON object as ``map<string, variant>``, NULL when not an object."""
    parsed = F.from_json(_enclosed(col_(value)), "m array<map<string,variant>>, end int", _JSON_OPTIONS)
    return _only_element(parsed, col_(value))
