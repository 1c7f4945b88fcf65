"""Business-date parsing as native Spark expressions.

Dates arrive as text in several spellings. A text is trimmed, a trailing time of day is
dropped, and the rest must match one of these layouts exactly:

    yyyy-M-d      2025-1-2, 2025-01-02
    yyyy/M/d      2025/01/02
    M/d/yyyy      01/02/2025 (month first)
    yyyyMMdd      20250102
    Mon d, yyyy   Jan 2, 2025 (English month abbreviation, any case)

The result must be a real calendar day with a year of at least 1; anything else is NULL.
Layouts are matched with regular expressions and rewritten to ``yyyy-MM-dd``, which a
``try_cast`` checks against the calendar, so the expression never raises and does not
depend on the session's datetime-parser settings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order; their position is the month number.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_TIME_OF_DAY = r"(?:[Tt]|\s+)\d{1,2}:\d{2}(?::\d{2}(?:[.,]\d{1,9})?)?$"

# Each accepted layout is rewritten to "year|month|day"; the layouts exclude each other and
# the rewritten text matches none of them, so the rewrites can be chained.
_TO_CANONICAL = (
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", "$1|$2|$3"),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "$1|$2|$3"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3|$1|$2"),
    (r"^(\d{4})(\d{2})(\d{2})$", "$1|$2|$3"),
    (r"^([A-Za-z]{3})\s+(\d{1,2}),\s*(\d{4})$", "$3|$1|$2"),
)

# "year|month|day" with a year from 0001, month as 1-2 digits or an English abbreviation.
_CANONICAL = r"^((?!0000)\d{4})\|(\d{1,2}|[A-Za-z]{3})\|(\d{1,2})$"


# White space removed around numbers and dates: space, tab, line feed, vertical tab,
# form feed and carriage return.
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _strip(c: Column) -> Column:
    return F.trim(c, F.lit(_WHITE_SPACE))


def canonical_date_text(text: Column) -> Column:
    """The text as "year|month|day" when it matches an accepted layout, else other text."""
    t = _strip(F.regexp_replace(_strip(text), _TIME_OF_DAY, ""))
    for pattern, replacement in _TO_CANONICAL:
        t = F.regexp_replace(t, pattern, replacement)
    return t


def _iso_text(canon: Column) -> Column:
    """"yyyy-MM-dd" built from a canonical text; empty parts make it unparseable."""
    month_text = F.regexp_extract(canon, _CANONICAL, 2)
    month_names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    named = F.array_position(month_names, F.lower(month_text))
    month = F.when(month_text.rlike(r"^\d+$"), month_text).otherwise(named.cast("string"))
    return F.concat_ws(
        "-",
        F.regexp_extract(canon, _CANONICAL, 1),
        F.lpad(month, 2, "0"),
        F.lpad(F.regexp_extract(canon, _CANONICAL, 3), 2, "0"),
    )


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (keeps large expressions compact)."""
    return F.transform(F.array(value), body).getItem(0)


# The common spelling; such a text is cast directly, skipping the layout rewrites.
_PLAIN_ISO = r"^\d{4}-\d{2}-\d{2}$"


def parse_date(text: Column) -> Column:
    """Date of a business-date text, or NULL when it is not a real date. Never raises.

    The canonical "yyyy-MM-dd" text is cast to a date; the cast checks the calendar
    (month 1-12, day within the month, leap years) and gives NULL instead of raising.
    Texts already spelled "yyyy-MM-dd" take a short path that is a single cast.
    """
    plain = text.rlike(_PLAIN_ISO) & ~text.startswith("0000")
    general = _bind(canonical_date_text(text), lambda c: _iso_text(c).try_cast("date"))
    # A bar only separates the parts of the canonical text; no layout has one.
    return F.when(plain, text.try_cast("date")).when(~text.contains("|"), general)


def parse_date_strict(text: Column, column_name: str = "bus_date") -> Column:
    """Like parse_date, but a non-NULL text that is not a real date fails the query."""
    message = F.concat(F.lit(f"{column_name} is not a date: "), text)
    return _bind(
        parse_date(text),
        lambda d: F.when(text.isNotNull() & d.isNull(), F.raise_error(message)).otherwise(d),
    )
