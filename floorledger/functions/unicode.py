"""Text normalisation that Spark has no built-in for.

Unicode NFC normalisation runs as a vectorised pandas UDF. Callers apply it to distinct
texts only (after a grouping), so the Python work scales with the number of distinct
values, not with the number of rows.
"""

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normalize_key_text(texts: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())
