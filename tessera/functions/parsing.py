"""Lenient parsing of text fields into typed values.

Malformed text becomes NULL instead of failing the job, so one bad row never
stops a nightly load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Counts up to this can be multiplied out in 64 bits when ratios are rounded.
MOST_COUNTED = 10**14


def strip_space(col: Column | str) -> Column:
    """Remove white space (space, tab, line breaks) at both ends."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def whole_number(col: Column | str, kind: str = "bigint") -> Column:
    """Text read as an optionally signed run of digits, surrounding white space ignored, else NULL.

    ``''``, ``'NA'``, ``'1,2'`` and ``'1.5'`` give NULL, and so does a value
    that overflows ``kind``.  Spark's ANSI ``try_cast`` has exactly these
    rules and runs without regular expressions.
    """
    return (F.col(col) if isinstance(col, str) else col).try_cast(kind)


def date_parts(col: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day numbers of a ``y-m-d`` string, NULL unless it has three numeric parts."""
    parts = F.split(F.col(col) if isinstance(col, str) else col, "-")
    ok = F.size(parts) == 3
    return tuple(F.when(ok, F.get(parts, i).try_cast("int")) for i in range(3))


def ymd_date(col: Column | str) -> Column:
    """A ``y-m-d`` string as a date; unpadded parts are fine, impossible dates give NULL.

    The date parser handles the common spellings; only text it rejects takes
    the slower route through the split numbers (for spaces around parts).
    """
    c = F.col(col) if isinstance(col, str) else col
    y, m, d = date_parts(c)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    slow = F.when(y.isNotNull() & m.isNotNull() & d.isNotNull() & (y >= 0) & (m >= 0) & (d >= 0) & (y <= 9999),
                  F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(F.try_to_date(c, "y-M-d"), slow)


def integer_quotient(top: Column, bottom: Column) -> Column:
    """Whole-number division without a detour through doubles; NULL for a divisor of 0."""
    return F.call_function("div", top, F.nullif(bottom, F.lit(0)))


def ratio_hundredths(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` in hundredths, rounded half away from zero.

    Exact integer arithmetic, so 1.005 rounds to 1.01 on every engine.  NULL
    when either side is NULL, the denominator is 0, or a side is beyond
    ``MOST_COUNTED``, which no real count reaches but garbled text can.
    """
    numerator, denominator = (F.when(c.between(-MOST_COUNTED, MOST_COUNTED), c.cast("bigint")) for c in (numerator, denominator))
    n = F.abs(numerator) * 20000
    d = F.abs(denominator)
    top = n + d
    bottom = d * 2
    magnitude = integer_quotient(top, bottom)
    negative = (numerator < 0) != (denominator < 0)
    return F.when(
        numerator.isNotNull() & denominator.isNotNull() & (denominator != 0),
        F.when(negative & (numerator != 0), -magnitude).otherwise(magnitude),
    )


def percent_text(hundredths: Column) -> Column:
    """Hundredths as ``'50.0%'``, ``'12.5%'`` or ``'33.33%'``: trailing zeros dropped, one decimal kept."""
    sign = F.when(hundredths < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(hundredths)
    whole = integer_quotient(a, F.lit(100))
    frac = a % 100
    decimals = (
        F.when(frac == 0, F.lit("0"))
        .when(frac % 10 == 0, integer_quotient(frac, F.lit(10)).cast("string"))
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    )
    return F.when(hundredths.isNotNull(), F.concat(sign, whole.cast("string"), F.lit("."), decimals, F.lit("%")))
