"""String checks used to fit rows to target tables and to audit keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points; Spark's `char_length` counts code points."""
    return F.char_length(F.col(c) if isinstance(c, str) else c)


def fits(c: Column | str, max_len: int) -> Column:
    """True when a string is NULL or at most `max_len` code points long."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (code_points(col) <= max_len)


@F.pandas_udf(T.StringType())
def normalize_code(values: pd.Series) -> pd.Series:
    """NFKC-normalise, strip surrounding white space (no-break space included), upper-case.

    Spark has no Unicode normalisation function, so this is a vectorised
    pandas UDF; callers apply it to distinct values only, never per row.
    """
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip().upper()
    )
