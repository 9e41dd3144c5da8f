"""Keep one deterministic row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(
    df: DataFrame, keys: list[str], order_by: list[str] | None = None
) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order_by`` ascending, nulls last.

    ``order_by`` defaults to all non-key columns in column order; any column
    not named is appended as a tiebreaker, so the survivor never depends on
    input order.  Strings compare by code point.

    Written as ``min`` over a struct rather than a window: ``min`` is a
    partial aggregate, so each map task reduces a hot key to one row before
    the shuffle and a key holding a third of the data costs no more than any
    other.
    """
    order = list(order_by or [c for c in df.columns if c not in keys])
    order += [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, name in enumerate(order):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    best = F.min(F.struct(*fields)).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    out = [F.col(k) for k in keys] + [
        F.col(f"_best.v{i}").alias(name) for i, name in enumerate(order)
    ]
    return picked.select(*out).select(*df.columns)
