"""Number parsing, exact money sums and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent.  Thousands separators, NaN and words are not numbers.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Money is summed as an exact decimal so the result does not depend on the
# order in which partitions are combined.  Amounts and sums from MOST_MONEY on
# don't fit it and are added as doubles.
MONEY = "decimal(38,10)"
MOST_MONEY = 1e27


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(c: str | Column) -> Column:
    """Amount text trimmed of blanks; empty becomes null."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None)).otherwise(t)


def parse_amount(c: str | Column) -> Column:
    """Parsed double of a plain decimal number within a double's range, else null."""
    t = amount_text(c)
    value = t.try_cast("double")
    return F.when(t.rlike(PLAIN_NUMBER) & (F.abs(value) < float("inf")), value)


def _within(c: Column, low: Column, high: Column) -> Column:
    """``c`` held between two limits; null stays null."""
    return F.when(c < low, low).when(c > high, high).otherwise(c)


def _exact_sum(c: Column) -> Column:
    return F.when(F.max(F.abs(c)) < MOST_MONEY, F.try_sum(c.try_cast(MONEY)))


def money_sum(c: str | Column) -> Column:
    """Exact sum of a double money column as a decimal; sums beyond MOST_MONEY stay at it."""
    c = _col(c)
    return F.coalesce(_exact_sum(c), _within(F.sum(c), F.lit(-MOST_MONEY), F.lit(MOST_MONEY)).cast(MONEY))


def money_total(c: str | Column) -> Column:
    """Sum of a double money column as a double: exact before the last rounding, up to MOST_MONEY."""
    c = _col(c)
    return F.coalesce(_exact_sum(c).cast("double"), F.sum(c))


def truncate(c: str | Column) -> Column:
    """Truncate toward zero to a whole number (bigint); larger ones become the largest bigint."""
    return _within(_col(c), F.lit(-2 ** 63), F.lit(2 ** 63 - 1)).cast("bigint")


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even.

    Computed as rint(x * 10^d) / 10^d, the same way numpy and DuckDB's
    round_even do it on doubles.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; null when whole is 0."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(whole).cast("double"))


def percent1(part: str | Column, whole: str | Column) -> Column:
    """Percentage rounded to one decimal, halves to even."""
    return round_half_even(percent(part, whole), 1)
