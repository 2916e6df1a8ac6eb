"""Class slots of the teaching day and the time-of-day rule that assigns them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import as_column

# The three daily class slots: (slot number, start, end), both ends inclusive.
CLASS_SLOTS: tuple[tuple[int, str, str], ...] = (
    (1, "08:00:00", "10:00:00"),
    (2, "10:20:00", "12:20:00"),
    (3, "14:00:00", "16:00:00"),
)


def _micros(clock: str) -> int:
    t = dt.time.fromisoformat(clock)
    return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond


def check_slots(slots=CLASS_SLOTS) -> list[tuple[int, int, int]]:
    """Slots as (slot, start, end) microseconds of the day; rejects overlaps."""
    spans = sorted((_micros(a), _micros(b), s) for s, a, b in slots)
    for (a1, b1, s1), (a2, _, s2) in zip(spans, spans[1:]):
        if a2 <= b1:
            raise ValueError(f"class slots {s1} and {s2} overlap")
    for a, b, s in spans:
        if b < a:
            raise ValueError(f"class slot {s} ends before it starts")
    return [(s, a, b) for a, b, s in spans]


def micros_of_day(ts: Column | str) -> Column:
    """Microseconds on the clock of a wall-clock ``timestamp_ntz``, whatever the session's time zone."""
    t = as_column(ts)
    seconds = (F.hour(t) * 60 + F.minute(t)) * 60 + F.date_part(F.lit("SECOND"), t)
    return (seconds * 1_000_000).cast("long")


def slot_of(ts: Column | str, slots=CLASS_SLOTS, otherwise: int | None = None) -> Column:
    """The class slot whose span holds the time of day of ``ts``, exact to the microsecond.

    Both ends are inclusive, so 10:00:00 is in slot 1 and 10:00:00.000001 in
    none. Times in no slot give ``otherwise`` (NULL by default).
    """
    m = micros_of_day(ts)
    expr = None
    for s, a, b in check_slots(slots):
        cond = m.between(a, b)
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    return expr.otherwise(F.lit(otherwise).cast("int"))


def slot_start(session_date: Column | str, slot: Column | str, slots=CLASS_SLOTS) -> Column:
    """Start of ``slot`` on ``session_date`` as a ``timestamp``, increasing with (date, slot).

    Used as the event-time column of streaming deduplication, which needs a
    ``timestamp``; only its order matters.
    """
    starts = F.create_map(*[x for s, a, _ in check_slots(slots) for x in (F.lit(s), F.lit(a))])
    midnight = F.unix_micros(F.to_timestamp(as_column(session_date)))
    return F.timestamp_micros(midnight + F.element_at(starts, as_column(slot)))
