"""Exact numeric helpers.

Measures arrive as text and are typed late.  Rounding is half-up (away from
zero) and is done on exact decimals or integers, never on doubles, so results
do not move at bucket edges.  Java's ``$`` also matches before a trailing
newline, so patterns anchor with ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits, optional '.' and digits.
# No spaces, exponent, '.5' or '5.'.
NUMERIC_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def is_numeric(c: Column) -> Column:
    """True when the whole text is a plain decimal number; false for NULL."""
    return F.coalesce(c.rlike(NUMERIC_PATTERN), F.lit(False))


def is_all_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(DIGITS_PATTERN), F.lit(False))


def digits_to_int(c: Column) -> Column:
    """The integer of an all-digit text, else NULL (e.g. 'Not Available', ' 4')."""
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def round_text(c: Column, scale: int) -> Column:
    """Exact half-up rounding of a numeric text to ``scale`` places.

    Half-up at ``scale`` places depends only on the first ``scale + 1``
    fractional digits, so the rest is cut before the cast and no double
    rounding can occur.  NULL for non-numeric text or more than
    ``37 - scale`` integer digits (beyond every range the warehouse keeps).
    """
    kept = F.regexp_replace(c, r"(\.[0-9]{%d})[0-9]+\z" % (scale + 1), "$1")
    exact = F.when(c.rlike(NUMERIC_PATTERN), kept.try_cast(f"decimal(38,{scale + 1})"))
    return F.round(exact, scale).cast(f"decimal(38,{scale})")


def _floor_div(x: Column, y: Column) -> Column:
    """floor(x / y) for non-negative integral decimals x and y > 0, exactly.

    ``x - pmod(x, y)`` is a multiple of ``y``, so the decimal division that
    follows has no fraction to round.
    """
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def _half_up_int_div(num: Column, den: Column) -> Column:
    """num / den rounded half-up (away from zero) to an integer; den != 0."""
    a = F.abs(num)
    b = F.abs(den)
    sign = (F.signum(num) * F.signum(den)).cast("decimal(38,0)")
    return sign * _floor_div(a * 2 + b, b * 2)


def half_up_ratio(num: Column, den: Column, scale: int, precision: int = 10) -> Column:
    """``num / den`` rounded half-up to ``scale`` places as decimal(precision, scale).

    ``num`` and ``den`` are integers; NULL when ``den`` is 0 or NULL.
    """
    n = num.cast("decimal(38,0)") * F.lit(10 ** scale).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.when(d.isNotNull() & (d != 0), _half_up_int_div(n, d))
    return (q / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def half_up_mean(total_units: Column, count: Column, in_scale: int, out_scale: int,
                 precision: int) -> Column:
    """Exact mean rounded half-up to ``out_scale`` places.

    ``total_units`` is the sum of the values in units of ``10**-in_scale`` (an
    integer) and ``count`` the number of values; NULL when ``count`` is 0.
    """
    up = 10 ** max(out_scale - in_scale, 0)
    down = 10 ** max(in_scale - out_scale, 0)
    n = total_units.cast("decimal(38,0)") * F.lit(up).cast("decimal(38,0)")
    d = count.cast("decimal(38,0)") * F.lit(down).cast("decimal(38,0)")
    q = F.when(d > 0, _half_up_int_div(n, d))
    return (q / F.lit(10 ** out_scale)).cast(f"decimal({precision},{out_scale})")


def units(c: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as an integral count of its last digit."""
    return (c * F.lit(10 ** scale)).cast("decimal(38,0)")


def exact_mean_double(total_units: Column, count: Column, in_scale: int) -> Column:
    """Mean of decimals as a double from their exact integral sum: the sum
    and the scaled count are exact in a double below 2^53, so the one
    division is the only rounding."""
    return F.when(count > 0, total_units.cast("double")
                  / (count.cast("double") * F.lit(float(10 ** in_scale))))
