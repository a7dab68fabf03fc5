"""Reading rules that turn delivered text cells into typed values.

All rules are built-in Spark expressions, so they run inside whole-stage code
generation and never raise on bad input: an unreadable cell reads as null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent. Anchored with
# \A and \z: a "$" anchor would also accept a trailing line break.
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date written exactly as YYYY-MM-DD.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_LONG_LIMIT = 9.223372036854775e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, tokens: Iterable[str] = ("",)) -> Column:
    """The cell, or null when it is null or exactly one of ``tokens``."""
    c = _col(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)


def read_text(c: Column | str, tokens: Iterable[str] = ("",)) -> Column:
    """Text kept exactly as delivered (no trimming, no case folding); missing is null."""
    return missing_to_null(c, tokens).cast("string")


def read_number(c: Column | str) -> Column:
    """Double value of a decimal number after trimming spaces; anything else is null.

    ``NaN``, ``inf``, ``12,90`` and ``9.99 EUR`` do not match the pattern and read as null.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def read_integer(c: Column | str) -> Column:
    """Long value of a number that is whole (``3.0`` reads 3, `` 2 `` reads 2); else null."""
    n = read_number(c)
    whole = (n == F.floor(n)) & (F.abs(n) < F.lit(_LONG_LIMIT))
    return F.when(whole, n.try_cast("long"))


def read_date(c: Column | str) -> Column:
    """Date of a cell written exactly as YYYY-MM-DD naming a real day; else null."""
    t = _col(c).cast("string")
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
