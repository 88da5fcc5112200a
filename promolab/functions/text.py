"""Text normalisation for the dirty label, status, code and city columns.

Trimming, case folding and space collapsing stay in the JVM. Unicode
normalisation has no Spark SQL built-in, so it runs as an Arrow-batched
pandas UDF on the rows where they are. (A join with the few distinct spellings
would gather all rows of a large city in one task.)
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolab.functions import ship_with_tasks

ship_with_tasks(__name__)

_EDGE_SPACE = r"^\s+|\s+$"
_INNER_SPACE = r"\s+"


def trimmed(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_as_col(col), _EDGE_SPACE, "")


def folded(col: Column | str) -> Column:
    """Trim and lower-case: the rule for labels, status and tier."""
    return F.lower(trimmed(col))


def collapsed(col: Column | str) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(trimmed(col), _INNER_SPACE, " ")


def upper_code(col: Column | str) -> Column:
    """Coupon code as typed at checkout: trimmed, upper-cased, null when empty."""
    code = F.upper(trimmed(col))
    return F.when(code == "", F.lit(None).cast("string")).otherwise(code)


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nfc_text(value: str | None) -> str | None:
    """Unicode canonical composition (NFC)."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value)


def accent_free_text(value: str | None) -> str | None:
    """Canonical decomposition with combining marks dropped."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def nfc_udf(values: pd.Series) -> pd.Series:
    return values.map(nfc_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def accent_free_udf(values: pd.Series) -> pd.Series:
    return values.map(accent_free_text, na_action="ignore")


def city_key(col: Column | str) -> Column:
    """JVM half of the city key: collapse white space and lower-case.

    Callers finish it with ``accent_free_udf``.
    """
    return F.lower(collapsed(col))
