"""Accent folding, the one text step Spark has no built-in expression for.

Unicode canonical decomposition (NFD) followed by dropping combining marks
runs in Python on Arrow batches.  Each batch folds its distinct values once,
so repeated values (city names, labels) cost one call per batch, not per row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.session import ship_by_value


def fold_text(text: str) -> str:
    """NFD decomposition with every combining mark removed."""
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))


def _fold_batch(texts: pd.Series) -> pd.Series:
    folded = {value: fold_text(value) for value in texts.dropna().unique()}
    return texts.map(folded)


def fold_accents(col: Column) -> Column:
    """``col`` with accents removed; null stays null."""
    return F.pandas_udf(_fold_batch, "string")(col)


ship_by_value(__name__)
