"""Exact number parsing for money and game counts as native Spark expressions.

A number text may carry surrounding white space, a sign, a decimal point and an exponent
(``12.5``, ``-0.01``, ``1e3``). Thousands separators, currency symbols, ``Infinity`` and
``NaN`` are not numbers. Casting through Spark's decimal type parses the text exactly and
rounds half away from zero, so no binary floating point is involved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"


# White space removed around numbers and dates: space, tab, line feed, vertical tab,
# form feed and carriage return.
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _strip(c: Column) -> Column:
    return F.trim(c, F.lit(_WHITE_SPACE))


def is_number(text: Column) -> Column:
    """True when the text is a finite decimal number, NULL for NULL input."""
    return _strip(text).rlike(NUMBER_PATTERN)


def parse_money(text: Column) -> Column:
    """decimal(28,6) of a number text rounded half away from zero, else NULL."""
    t = _strip(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(28,6)"))


def parse_games(text: Column) -> Column:
    """bigint of a number text rounded half away from zero, else NULL.

    Rounding goes straight from the full text to an integer, so 12.4999999 gives 12
    and not 13 as a detour through six decimals would.
    """
    t = _strip(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,0)").try_cast("bigint"))


def strict(parsed: Column, text: Column, column_name: str) -> Column:
    """Fail the query when a non-NULL text did not parse."""
    message = F.concat(F.lit(f"{column_name} is not a number: "), text)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_money_strict(text: Column, column_name: str) -> Column:
    return strict(parse_money(text), text, column_name)


def parse_games_strict(text: Column, column_name: str = "games_played_sum") -> Column:
    return strict(parse_games(text), text, column_name)
