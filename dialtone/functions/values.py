"""Column expressions for the scalar work on call records.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and never leaves
the JVM.  Nothing in this module touches data on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer with an optional sign, surrounded by optional white space.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
# A full call time: exactly fourteen ASCII digits, with seconds below 60.
_CALLTIME_14 = r"^[0-9]{12}[0-5][0-9]\z"
# A month key: four digits, then 01 to 12.
_YYYYMM = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(calltime: Column | str) -> Column:
    """The month key of a call: the first six characters of its call time."""
    return F.substring(col_(calltime), 1, 6)


def duration_seconds(duration: Column | str) -> Column:
    """Decimal reading of a duration text.

    White space around the value is ignored; an optional sign and digits that
    fit a 32-bit int give the number, anything else NULL.  '0123' is 123.
    """
    d = col_(duration)
    return F.when(d.rlike(_INT_TEXT), F.regexp_replace(d, r"\s", "").try_cast("int"))


def call_timestamp(calltime: Column | str) -> Column:
    """``yyyyMMddHHmmss`` read as a wall-clock timestamp without zone.

    Only exactly fourteen ASCII digits that name a real date and time give a
    value; 30 February, month 13, hour 24 or second 60 give NULL.
    """
    t = col_(calltime)
    fields = [F.substring(t, start, n).cast("int") for start, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    return F.when(t.rlike(_CALLTIME_14), F.try_make_timestamp_ntz(*fields))


def epoch_seconds_utc(ts_ntz: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp read as UTC.

    The difference of two zone-less moments, so the session time zone plays no
    part.  ``ts_ntz`` stands in it once: a filter on the result repeats it.
    """
    since = col_(ts_ntz) - F.lit("1970-01-01").cast("timestamp_ntz")
    return since.cast("interval second").cast("bigint")


def is_month_key(text: Column | str) -> Column:
    """True when the first six characters form ``yyyyMM`` with month 01 to 12."""
    return F.coalesce(F.substring(col_(text), 1, 6).rlike(_YYYYMM), F.lit(False))


def month_index(month: Column | str) -> Column:
    """Months since year 0 of a valid ``yyyyMM`` key; consecutive months differ by one."""
    m = col_(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 5, 2).cast("int") - 1


def month_from_index(idx: Column | str) -> Column:
    """Inverse of :func:`month_index`."""
    i = col_(idx)
    return F.format_string("%04d%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def java_string_hash(text: Column, length: int) -> Column:
    """The JVM ``String.hashCode`` of a text of exactly ``length`` characters.

    ``sum(code(s_i) * 31^(n-1-i))`` wrapped to a signed 32-bit value.  The sum
    is unrolled into ``length`` terms so that Catalyst can fold and codegen it;
    each term fits a bigint, and the wrap is done once at the end.
    """
    total = None
    for i in range(length):
        term = F.ascii(F.substring(text, i + 1, 1)).cast("bigint") * F.lit(31 ** (length - 1 - i))
        total = term if total is None else total + term
    wrapped = F.pmod(total + F.lit(2 ** 31), F.lit(2 ** 32)) - F.lit(2 ** 31)
    return wrapped.cast("bigint")


def salt_bucket(tel: Column | str, month: Column | str, buckets: int = 6) -> Column:
    """Salt of a subscriber-month in the salted store layout.

    ``|H(last four characters of tel, left-padded with '0') XOR H(month)| mod buckets``
    with ``H`` the JVM string hash; the absolute value is taken in 64 bits.
    """
    last4 = F.lpad(F.right(col_(tel), F.lit(4)), 4, "0")
    h = java_string_hash(last4, 4).bitwiseXOR(java_string_hash(col_(month), 6))
    return (F.abs(h) % F.lit(buckets)).cast("int")


def pad_duration(seconds: Column | str) -> Column:
    """Zero-pad an integer to at least four digits, sign first: 45 -> 0045, -5 -> -0005.

    Wider numbers are kept whole (12345 stays 12345); NULL stays NULL.
    """
    s = col_(seconds).cast("bigint")
    digits = F.abs(s).cast("string")
    padded = F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s < 0, F.concat(F.lit("-"), padded)).otherwise(padded)


def row_key(caller: Column | str, callee: Column | str, calltime: Column | str) -> Column:
    """The wide-column row key ``caller-callee-calltime``.

    ``concat`` rather than ``concat_ws``: a NULL part gives a NULL key instead
    of silently dropping the part.
    """
    return F.concat(col_(caller), F.lit("-"), col_(callee), F.lit("-"), col_(calltime))
