"""Date cleaning: ISO timestamp text to calendar dates, weekday names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import as_column

# A calendar date written as four-digit year, two-digit month and day.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(col: Column | str) -> Column:
    """The first ten characters of ``col`` read as a ``yyyy-mm-dd`` date.

    Exported timestamps such as ``1965-03-02T00:00:00Z`` become
    ``1965-03-02`` with no time-zone shift, so dates before 1970 stay as
    written. NULL when the text is NULL, shorter than ten characters, not in
    that layout (``31/12/2001``) or not a real day (``2001-02-30``).
    """
    head = F.substring(as_column(col), 1, 10)
    return F.when(head.rlike(_ISO_DAY), head.try_cast("date"))


def weekday_name(col: Column | str) -> Column:
    """English weekday name of a date: ``Monday`` ... ``Sunday``."""
    return F.date_format(as_column(col), "EEEE")
