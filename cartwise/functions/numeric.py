"""Tolerant comparison and exact money arithmetic.

Money is summed as ``decimal(38, 10)`` so totals do not depend on the order in
which partial sums meet, and are rounded half away from zero only at the end.
Amounts too large for that are summed beside it as doubles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

MONEY = "decimal(38,10)"
#: From here on a double has no cents; ten billion smaller amounts still fit the decimal.
LARGE = 1e18

# Tolerances of the production checks and of the reconciliation drill-downs.
STRICT_RTOL, STRICT_ATOL = 1e-5, 1e-8
CENT_RTOL, CENT_ATOL = 1e-5, 0.01


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_close(a: Column | str, b: Column | str, rtol: float = STRICT_RTOL,
             atol: float = STRICT_ATOL) -> Column:
    """True when ``|a - b| <= atol + rtol * |b|``; ``b`` is the reference side.

    A null on either side is never close (the result is false, not null).
    """
    a, b = _col(a), _col(b)
    return F.coalesce(F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b), F.lit(False))


def money(c: Column | str) -> Column:
    """An amount: exact as a decimal below 1e18, as the double it is from there on, where it has no cents.

    Sums of amounts keep the two apart, so that no size of amount is lost or fails a query.
    """
    c = _col(c)
    small = F.abs(c) < LARGE
    return F.struct(F.when(small, c.cast(MONEY)).alias("exact"), F.when(~small, c).alias("large"))


def sum_money(c: Column | str, over: WindowSpec | None = None) -> Column:
    """The sum of amounts, as an aggregate or over a window."""
    c = _col(c)
    add = lambda part: F.sum(part) if over is None else F.sum(part).over(over)
    return F.struct(add(c["exact"]).cast(MONEY).alias("exact"), add(c["large"]).alias("large"))


def money_sum(c: Column | str) -> Column:
    """Exact sum of the non-null doubles as an amount (null parts when there are none)."""
    return sum_money(money(c))


def money_value(c: Column | str) -> Column:
    """An amount as a double; null if it has no part."""
    return _value(_col(c), lambda exact: exact)


def round_money(c: Column | str, places: int = 2) -> Column:
    """An amount rounded half away from zero, as a double."""
    return _value(_col(c), lambda exact: F.round(exact, places))


def _value(c: Column, change: Callable[[Column], Column]) -> Column:
    exact = change(c["exact"]).cast("double")
    return F.when(c["large"].isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + c["large"])


def money_difference(a: Column | str, b: Column | str, places: int = 2) -> Column:
    """``a - b`` of two doubles, exact and rounded half away from zero below 1e18."""
    a, b = _col(a), _col(b)
    small = (F.abs(a) < LARGE) & (F.abs(b) < LARGE)
    return F.when(small, F.round(a.try_cast(MONEY) - b.try_cast(MONEY), places).cast("double")).otherwise(a - b)


def mean_money(total: Column | str, n: Column | str, places: int = 2) -> Column:
    """An amount divided by a count, rounded half away from zero; null when the count is 0 or null."""
    total, n = _col(total), _col(n)
    return F.when(total["large"].isNull(), exact_mean(total["exact"], n, places)).when(n > 0, money_value(total) / n)


def money_percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` of two amounts, rounded half away from zero; null when whole is 0 or null."""
    part, whole = _col(part), _col(whole)
    small = part["large"].isNull() & whole["large"].isNull()
    return F.when(small, percent(part["exact"], whole["exact"], places)).when(
        money_value(whole) != 0, F.round(100 * money_value(part) / money_value(whole), places))


def _ratio(part: Column, whole: Column, factor: int, places: int) -> Column:
    """``factor * part / whole`` rounded once, half away from zero; null when ``whole`` is.

    Exact for amounts under 1e18, by quotient and remainder; larger ones divide as doubles.
    """
    scale = factor * 10 ** places
    a = part.try_cast("decimal(28,10)") * F.lit(scale).cast(f"decimal({len(str(scale))},0)")
    b = whole.try_cast("decimal(28,10)")
    rest = a % b
    away = F.when(2 * F.abs(rest) >= F.abs(b), F.signum(a) * F.signum(b)).otherwise(0.0)
    exact = (((a - rest) / b).cast("double") + away) / 10 ** places
    return F.coalesce(exact, F.round(factor * part.cast("double") / whole.cast("double"), places))


def exact_mean(total: Column | str, n: Column | str, places: int = 2) -> Column:
    """``total / n`` rounded half away from zero; null when ``n`` is 0 or null."""
    total, n = _col(total), _col(n)
    return _ratio(total, F.when(n > 0, n), 1, places)


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; null when whole is 0 or null."""
    part, whole = _col(part), _col(whole)
    return _ratio(part, F.when(whole != 0, whole), 100, places)
