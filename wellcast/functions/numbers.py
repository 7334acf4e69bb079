"""Number parsing column expressions for uploaded text cells.

Three readings of a text cell are needed:

* :func:`safe_cast_float` - the whole trimmed text must be a number (NaN and
  infinity spelled out are accepted), with optional inclusive bounds.
* :func:`parse_float_prefix` - lenient: the longest numeric prefix, the way a
  browser-side ``parseFloat`` reads it (``'12.5abc'`` is 12.5).
* :func:`strict_finite_decimal` - the whole trimmed text must be a finite
  decimal number.

All are regular-expression checks followed by a cast, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_BODY = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
DECIMAL_FULL = rf"^{DECIMAL_BODY}$"
SPECIAL_FULL = r"^(?i)([+-]?)(nan|inf|infinity)$"
PREFIX = rf"^\s*({DECIMAL_BODY})"
INFINITY_PREFIX = r"^\s*([+-]?)Infinity"
EDGE_SPACE = r"^\s+|\s+$"

NAN = float("nan")
INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(text), EDGE_SPACE, "")


def _bounded(value: Column, min_val: float | None, max_val: float | None) -> Column:
    ok = F.lit(True)
    # A NaN passes both bounds: no comparison with NaN holds.
    if min_val is not None:
        ok = ok & (F.isnan(value) | (value >= F.lit(float(min_val))))
    if max_val is not None:
        ok = ok & (F.isnan(value) | (value <= F.lit(float(max_val))))
    return F.when(ok, value)


def safe_cast_float(
    text: Column | str, min_val: float | None = None, max_val: float | None = None
) -> Column:
    """Whole-text number or null; NaN and infinity spellings accepted.

    Bounds are inclusive. Decimal commas, suffixes such as ``f`` and hex
    notation are not numbers here.
    """
    t = strip_space(_col(text).cast("string"))
    sign = F.regexp_extract(t, SPECIAL_FULL, 1)
    word = F.lower(F.regexp_extract(t, SPECIAL_FULL, 2))
    special = (
        F.when(word == "nan", F.lit(NAN))
        .when(sign == "-", F.lit(-INF))
        .otherwise(F.lit(INF))
    )
    value = (
        F.when(t.rlike(DECIMAL_FULL), t.try_cast("double"))
        .when(t.rlike(SPECIAL_FULL), special)
    )
    return _bounded(value, min_val, max_val)


def parse_float_prefix(text: Column | str) -> Column:
    """Longest leading decimal number after leading white space, else null.

    ``'12.5abc'`` gives 12.5, ``'12,5'`` gives 12, ``'0x1A'`` gives 0 and
    ``'-Infinity...'`` gives negative infinity. ``'NaN'`` is not a number
    here.
    """
    t = _col(text)
    digits = F.regexp_extract(t, PREFIX, 1)
    inf_sign = F.regexp_extract(t, INFINITY_PREFIX, 1)
    return (
        F.when(digits != "", digits.try_cast("double"))
        .when(t.rlike(INFINITY_PREFIX), F.when(inf_sign == "-", F.lit(-INF)).otherwise(F.lit(INF)))
    )


def strict_finite_decimal(text: Column | str) -> Column:
    """The trimmed text as a finite number when it is entirely a decimal."""
    t = strip_space(_col(text))
    value = F.when(t.rlike(DECIMAL_FULL), t.try_cast("double"))
    return F.when(F.abs(value) != F.lit(INF), value)


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes null so that aggregates skip it."""
    v = _col(value)
    return F.when(~F.isnan(v), v)


# Exact decimal accumulation for sums and means of measured values: the
# stored values carry a few decimals, so a decimal sum is exact and
# independent of the order in which partitions are combined, and half-even
# rounding of the result then sees the true tie cases (for example
# (47.78 + 49.01) / 2 = 48.395 exactly). decimal(18,6) is held in a long,
# which keeps the sums on Spark's fast decimal path. Values that do not fit
# (infinite, or 1e11 and beyond in magnitude) make their group fall back to
# double arithmetic instead of failing the cast.
EXACT_TYPE = "decimal(18,6)"
EXACT_LIMIT = 1e11


def fits_exact(value: Column | str) -> Column:
    """True for finite values small enough for the exact decimal type."""
    return F.abs(_col(value)) < F.lit(EXACT_LIMIT)


def exact_part(value: Column | str) -> Column:
    """The value as an exact decimal; null for null, NaN and values that do not fit."""
    v = _col(value)
    return F.when(~F.isnan(v) & fits_exact(v), v.cast(EXACT_TYPE))


def _needs_double(v: Column) -> Column:
    return F.count_if(v.isNotNull() & ~fits_exact(v)) > 0


def exact_sum(value: Column | str) -> Column:
    """Aggregate: sum skipping null and NaN, exact for values that fit."""
    v = nan_to_null(value)
    return F.when(_needs_double(v), F.sum(v)).otherwise(F.sum(exact_part(v)).cast("double"))


def round_half_even(value: Column | str, digits: int) -> Column:
    """Half-even rounding to ``digits`` decimals, returned as double."""
    return F.bround(_col(value), digits).cast("double")
