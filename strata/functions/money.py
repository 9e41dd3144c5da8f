"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on the order of addition.
Every amount here has two decimals, so each operand is cast to a decimal
before summing and the exact total is cast back to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def as_money(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.cast(MONEY)


def line_total(price: str = "price", freight: str = "freight_value") -> Column:
    """Exact price plus freight of one line; null if either is null."""
    return as_money(price) + as_money(freight)


def exact_sum(column: str | Column) -> Column:
    """Sum of two-decimal amounts, exact, returned as double."""
    return F.sum(as_money(column)).cast("double")
