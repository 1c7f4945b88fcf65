"""Splitting CSV records held as strings, as native Spark expressions.

A record is one CSV line (or several, when a quoted field holds a newline). Fields are
separated by commas, except inside a field that starts with a double quote; a field wrapped
in double quotes has them removed and each doubled quote inside turned into one. Text outside quotes is kept
verbatim, white space included.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorledger.schema import NA_TOKENS

# A field with the comma before it. Quotes count only where they open a field. The possessive
# quantifiers keep the work proportional to the record and need no stack.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

BYTE_ORDER_MARK = "﻿"


def is_blank(record: Column) -> Column:
    """Records that hold nothing but spaces or tabs are skipped like empty lines."""
    return record.rlike(r"^[ \t]*$")


def unquote(field: Column) -> Column:
    """Remove the quotes around a quoted field and undouble the quotes inside it."""
    body = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(field.rlike(r'(?s)^".*"$'), body).otherwise(field)


def split_fields(record: Column) -> Column:
    """array<string> of the record's fields, quotes removed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), unquote)


def header_names(header: Column) -> Column:
    """Column names of a header line: byte-order mark dropped, each name trimmed."""
    no_bom = F.regexp_replace(header, "^" + BYTE_ORDER_MARK, "")
    return F.transform(split_fields(no_bom), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))


def na_to_null(field: Column) -> Column:
    """NULL for the empty field and NA-like tokens, the text unchanged otherwise."""
    return F.when(~field.isin(*NA_TOKENS), field)
