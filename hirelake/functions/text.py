"""Text normalisation for matching names and values."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise_name(name: str | None) -> str | None:
    """NFC-normalise, case-fold and collapse white space; None stays None."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(normalise_name, na_action="ignore")


def name_key(col: Column | str) -> Column:
    """Matching key of a person's name.

    Spark has no Unicode normalisation or full case folding among its
    built-ins, so this one step runs as an Arrow-batched pandas UDF.
    """
    return _name_key(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.StringType())
def _plain_letters(values: pd.Series) -> pd.Series:
    return values.map(without_marks, na_action="ignore")


def without_marks(value: str) -> str:
    """The text without accents, white space, hyphens and underscores, and with A to Z in lower case."""
    kept = (c for c in unicodedata.normalize("NFD", value) if not (unicodedata.category(c).startswith("M") or c.isspace() or c in "-_"))
    return "".join(c.lower() if c.isascii() else c for c in kept)


def plain_letters(col: Column | str) -> Column:
    """Matching key of a misspelt value; see ``without_marks``."""
    return _plain_letters(F.col(col) if isinstance(col, str) else col)
