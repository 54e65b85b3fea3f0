"""Meter number shape checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A well-formed meter number: upper-case ASCII letters and digits only.
CLEAN_KEY_PATTERN = r"^[A-Z0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clean_key(key: Column | str) -> Column:
    """True when the key is only upper-case ASCII letters and digits."""
    return _col(key).rlike(CLEAN_KEY_PATTERN)


def _normal_text(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().upper()


@pandas_udf(T.StringType())
def _normal_key_udf(keys: pd.Series) -> pd.Series:
    return keys.map({key: _normal_text(key) for key in keys.dropna().unique()})


def normal_key(key: Column | str) -> Column:
    """Unicode NFKC form, trimmed of white space and upper-cased.

    Spark has no built-in Unicode normalization, so this is an Arrow-batched
    pandas UDF, which cleans each distinct key of a batch once. Full-width
    letters fold to ASCII under NFKC; look-alike letters of other scripts
    (such as Cyrillic) stay non-ASCII.
    """
    return _normal_key_udf(_col(key))


def has_non_ascii(text: Column | str) -> Column:
    """True when the text holds a character outside ASCII."""
    return _col(text).rlike("[^\\x00-\\x7F]")
