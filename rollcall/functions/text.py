"""Text cleaning of exported key and label columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cut_width(col: Column | str, width: int) -> Column:
    """Keep the first ``width`` characters; shorter values and NULL pass as they are.

    Keys of fixed width arrive with a trailing carriage return or a suffix
    (``IDEPT1234\\r``, ``IDEPT1234-ADJ``); cutting them is idempotent.
    """
    return F.substring(as_column(col), 1, width)


def strip_cr(col: Column | str) -> Column:
    """Delete every carriage return, wherever it occurs."""
    return F.translate(as_column(col), "\r", "")
