"""Sources read hand-written files exactly: positional CSV, inferred CSV, literal tables."""

import datetime as dt

from rollcall.schemas import RAW_SCHEMAS
from rollcall.sources.tables import literal_table


def _write(path, text: str) -> str:
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_literal_table_builds_a_small_dimension(spark):
    # A made-up two-day timetable.
    rows = [("Monday", "C1", "C2", "C3"), ("Tuesday", "C2", None, "C1")]
    df = literal_table(spark, rows, RAW_SCHEMAS["timetable"])
    assert df.count() == 2 and df.columns == ["day", "slot1", "slot2", "slot3"]
