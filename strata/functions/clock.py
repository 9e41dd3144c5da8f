"""Durations between wall-clock times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamp_ntz), negative if inverted.

    Subtracting wall clocks gives an interval without going through instants,
    so a change to or from daylight saving in between adds nothing.
    """
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")
