"""Product-name cleaning so that case, spacing and Unicode form do not split a product.

clean_name = NFC form, surrounding white space removed, inner runs of white
space collapsed to one space, lower-cased. NULL stays NULL. Spark has no
Unicode normaliser, so NFC is a small vectorised pandas UDF. Reports apply it to
distinct names after aggregation; only the job that stores clean rows needs it on
every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each name (NULL stays NULL)."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def clean_name(c) -> Column:
    """Cleaned product name: NFC, trimmed, inner white space collapsed, lower case."""
    c = F.col(c) if isinstance(c, str) else c
    composed = nfc(c)
    collapsed = F.regexp_replace(composed, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def padded(c) -> Column:
    """True when a non-NULL name has leading or trailing spaces or tabs."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", ""))
