"""From confirmed check-ins to daily sheets, scheduled classes and course registers.

Dates, slots and the timetable are small dimensions fixed by parameters, so
they are generated or broadcast; the per-student tables (sheets, routed
flags, registers) are keyed by (date, student) and shuffle on those keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import CLASS_SLOTS, ratio_half_up, slot_of, weekday_name
from rollcall.functions.slots import check_slots
from rollcall.operators.identity import UNKNOWN
from rollcall.schemas import REGISTER_KEY

# Attendance below this percentage of held sessions is a shortfall.
REGISTER_THRESHOLD = 75


def _slot_numbers(slots=CLASS_SLOTS) -> list[int]:
    return [s for s, _, _ in check_slots(slots)]


def date_range(start: dt.date, end: dt.date) -> Column:
    """Array of every date from ``start`` to ``end`` inclusive."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def class_dates(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end``: (session_date, day)."""
    days = spark.range(1).select(F.explode(date_range(start, end)).alias("session_date"))
    return days.select("session_date", weekday_name("session_date").alias("day"))


def assign_slot(checkins: DataFrame, slots=CLASS_SLOTS) -> DataFrame:
    """Place check-ins in the class slot of their time of day; drop those in no slot.

    The date is the calendar date of the wall-clock time stamp. The slot rule
    is a CASE expression over microseconds of the day, evaluated in the scan
    stage. Adds (session_date, slot).
    """
    return (
        checkins.withColumn("session_date", F.to_date("ts"))
        .withColumn("slot", slot_of("ts", slots))
        .where(F.col("slot").isNotNull())
    )


def daily_sheet(
    roster: DataFrame, slotted: DataFrame, start: dt.date, end: dt.date, slots=CLASS_SLOTS
) -> DataFrame:
    """Each day's sheet: (session_date, student_id, slot1, slot2, slot3) with 0/1 flags.

    Every roster student gets a row per date; students who checked in on a
    date but are not on the roster get one too. Roster rows (expanded over
    the dates) and check-in flags are unioned and reduced by one partial
    aggregate keyed by (date, student): repeats of a roster student, and
    several check-ins in one slot, collapse before the shuffle.
    """
    numbers = _slot_numbers(slots)
    flags = [f"slot{n}" for n in numbers]
    base = roster.select("student_id").select(
        F.explode(date_range(start, end)).alias("session_date"),
        "student_id",
        *[F.lit(0).alias(f) for f in flags],
    )
    seen = slotted.where(F.col("session_date").between(F.lit(start), F.lit(end))).select(
        "session_date",
        "student_id",
        *[(F.col("slot") == n).cast("int").alias(f) for n, f in zip(numbers, flags)],
    )
    return (
        base.unionByName(seen)
        .groupBy("session_date", "student_id")
        .agg(*[F.max(f).alias(f) for f in flags])
    )


def timetable_slots(timetable: DataFrame, slots=CLASS_SLOTS) -> DataFrame:
    """The weekly timetable unpivoted: (day, slot, course_id) for non-NULL courses."""
    numbers = _slot_numbers(slots)
    stack = ", ".join(f"{n}, slot{n}" for n in numbers)
    return timetable.selectExpr("day", f"stack({len(numbers)}, {stack}) AS (slot, course_id)").where(
        F.col("course_id").isNotNull()
    ).select("day", F.col("slot").cast("int").alias("slot"), "course_id")


def scheduled_classes(timetable: DataFrame, dates: DataFrame, slots=CLASS_SLOTS) -> DataFrame:
    """The course taught in each slot of each date: (session_date, day, slot, course_id).

    Dates join the timetable on their English weekday name; weekend dates
    have no timetable row and give no rows. Both sides are bounded by the
    date range and the week, so the join is a small broadcast hash join.
    """
    return dates.join(F.broadcast(timetable_slots(timetable, slots)), "day").select(
        "session_date", "day", "slot", "course_id"
    )


def route_to_courses(sheet: DataFrame, schedule: DataFrame, slots=CLASS_SLOTS) -> DataFrame:
    """Send each sheet row's slot flags to the courses taught then.

    Returns (course_id, student_id, session_date, slot, present). The
    schedule has at most (dates x slots) rows, a bound set by the date range,
    so it is broadcast and the sheet is not shuffled.
    """
    numbers = _slot_numbers(slots)
    flag = None
    for n in numbers:
        cond = F.col("slot") == n
        flag = F.when(cond, F.col(f"slot{n}")) if flag is None else flag.when(cond, F.col(f"slot{n}"))
    return sheet.join(F.broadcast(schedule.select("session_date", "slot", "course_id")), "session_date").select(
        "course_id", "student_id", "session_date", "slot", flag.cast("int").alias("present")
    )


def course_codes(timetable: DataFrame) -> Column:
    """Scalar subquery: sorted distinct non-NULL course codes of the timetable, as an array."""
    cols = [c for c in timetable.columns if c.startswith("slot")]
    codes = F.array_sort(F.array_distinct(F.filter(F.flatten(F.collect_list(F.array(*cols))), lambda x: x.isNotNull())))
    return timetable.select(codes).scalar()


def init_enrolments(roll_list: DataFrame, timetable: DataFrame) -> DataFrame:
    """Seed every timetabled course with the whole roll list: (course_id, student_id, student_name).

    Exact repeats of roll-list rows are removed; names stay as stored. The
    course list is a scalar subquery over the weekly timetable, exploded
    beside each student, so no join is needed.
    """
    students = roll_list.select("student_id", "student_name").distinct()
    return students.select(F.explode(course_codes(timetable)).alias("course_id"), "student_id", "student_name")


def enrolled_only(routed: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Routed rows whose (course_id, student_id) is enrolled (a left semi join)."""
    return routed.join(enrolments.select("course_id", "student_id"), ["course_id", "student_id"], "left_semi")


def merge_register(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: existing rows whose key is not updated, plus every update row."""
    keys = list(REGISTER_KEY)
    kept = existing.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*keys, "present"))


def register_wide(register: DataFrame, enrolments: DataFrame, course_id: str, dates: Sequence[dt.date]) -> DataFrame:
    """One course's register as a sheet: (student_id, student_name, <date>...) with 0/1 per class date.

    The pivot values are the given dates, which bounds the columns and spares
    the extra job that discovers them. Two slots of the course on one day
    show as present if either was attended; an enrolled student missing from
    a date keeps a NULL cell. Rows are ordered by student id, as a sheet.
    """
    values = [d.isoformat() for d in dates]
    wide = (
        register.where(F.col("course_id") == course_id)
        .withColumn("d", F.date_format("session_date", "yyyy-MM-dd"))
        .groupBy("student_id")
        .pivot("d", values)
        .agg(F.max("present"))
    )
    roster = enrolments.where(F.col("course_id") == course_id).select("student_id", "student_name")
    return roster.join(wide, "student_id", "left").orderBy("student_id")


def register_sessions(register: DataFrame) -> DataFrame:
    """Presence rate of every held session: (course_id, session_date, slot, n_enrolled, n_present, rate)."""
    return (
        register.groupBy("course_id", "session_date", "slot")
        .agg(F.count(F.lit(1)).alias("n_enrolled"), F.sum("present").cast("long").alias("n_present"))
        .withColumn("rate", F.col("n_present") / F.col("n_enrolled"))
    )


def weekly_presence(register: DataFrame) -> DataFrame:
    """Presence per course and Monday-start week: (course_id, week_start, n_rows, n_present, rate)."""
    return (
        register.groupBy("course_id", F.date_trunc("week", "session_date").cast("date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("present").cast("long").alias("n_present"))
        .withColumn("rate", F.col("n_present") / F.col("n_rows"))
    )


def student_course_attendance(register: DataFrame, threshold: float = REGISTER_THRESHOLD) -> DataFrame:
    """Each student's term attendance per course, with sessions still needed to reach ``threshold``."""
    need = F.ceil(F.col("sessions_held") * F.lit(threshold / 100.0)) - F.col("sessions_present")
    return (
        register.groupBy("course_id", "student_id")
        .agg(F.count(F.lit(1)).alias("sessions_held"), F.sum("present").cast("long").alias("sessions_present"))
        .withColumn("percentage", ratio_half_up("sessions_present", "sessions_held", 2, factor=100))
        .withColumn("must_attend", F.greatest(need, F.lit(0)).cast("long"))
    )


def register_shortfall_summary(per_student: DataFrame, threshold: float = REGISTER_THRESHOLD) -> DataFrame:
    """Per course: students, and those below ``threshold`` percent of held sessions."""
    return per_student.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if(F.coalesce(F.col("percentage") < threshold, F.lit(False))).alias("n_short"),
    )


def session_absentees(register: DataFrame) -> DataFrame:
    """Absent enrolled students per held session, ids sorted by character code.

    The list for one session is bounded by the course's enrolment.
    """
    return (
        register.where(F.col("present") == 0)
        .groupBy("course_id", "session_date", "slot")
        .agg(
            F.count(F.lit(1)).alias("n_absent"),
            F.array_sort(F.collect_set("student_id")).alias("absent_students"),
        )
    )


def daily_campus_span(checkins: DataFrame) -> DataFrame:
    """First and last confirmed check-in per student and day, and how many."""
    return checkins.groupBy("student_id", F.to_date("ts").alias("session_date")).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("n_checkins")
    )


def unknown_by_slot(matches: DataFrame, slots=CLASS_SLOTS) -> DataFrame:
    """Unrecognised sightings per date and slot (0 for outside every slot)."""
    return (
        matches.where(F.col("student_id") == UNKNOWN)
        .groupBy(F.to_date("ts").alias("session_date"), slot_of("ts", slots, otherwise=0).alias("slot"))
        .agg(F.count(F.lit(1)).alias("n_unknown"))
    )


def off_roster_checkins(slotted: DataFrame, roll_list: DataFrame) -> DataFrame:
    """Slotted check-ins of students on no roll list: (student_id, n_checkins, first_date, last_date)."""
    return (
        slotted.join(roll_list.select("student_id"), "student_id", "left_anti")
        .groupBy("student_id")
        .agg(
            F.count(F.lit(1)).alias("n_checkins"),
            F.min("session_date").alias("first_date"),
            F.max("session_date").alias("last_date"),
        )
    )


def approximate_daily_headcount(slotted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct students checked in per date (HyperLogLog++, relative error ``rsd``)."""
    return slotted.groupBy("session_date").agg(
        F.approx_count_distinct("student_id", rsd).cast("double").alias("approx_students")
    )
