"""Column-level cleaning steps: label codes, missing values, date parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order status codes: fixed ids for the lower-case status labels.
ORDER_STATUS_CODES = {
    "shipped": 1,
    "canceled": 2,
    "approved": 3,
    "invoiced": 4,
    "created": 5,
    "delivered": 6,
    "unavailable": 7,
    "processing": 8,
}

# Payment type codes: fixed ids for the payment type labels.
PAYMENT_TYPE_CODES = {
    "boleto": 1,
    "not_defined": 2,
    "credit_card": 3,
    "voucher": 4,
    "debit_card": 5,
}

# Text that replaces a missing review title or message.
NO_COMMENT = "no comment"


def encode_label(column: str | Column, codes: Mapping[str, int]) -> Column:
    """Integer code of a label, matched exactly (case and blanks matter).

    Unknown labels and null give null.  Built as a CASE chain so it stays a
    codegen'd JVM expression.
    """
    col = F.col(column) if isinstance(column, str) else column
    expr = None
    for label, code in codes.items():
        cond = col == F.lit(label)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows with a null (or NaN, for floating columns) in any column.

    Empty strings are values, not missing.
    """
    return df.na.drop(how="any", subset=subset)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns by fixed defaults."""
    return df.na.fill(dict(defaults))


_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_wall_clock(column: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` text to timestamp_ntz.

    Any other text (junk, impossible dates, other layouts, empty) gives null.
    The type has no time zone, so a midnight skipped by daylight saving stays valid.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.rlike(_DATE_TIME), col.try_cast("timestamp_ntz"))
