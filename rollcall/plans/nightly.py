"""The lasting course register, closed night by night as sightings arrive.

Sightings reach the server when the cameras have a connection, mostly at once but
some of them days later. Each night's run takes what arrived that day, marks the
students present in the courses they take, and corrects earlier dates where a
sighting came late. The register keeps every run's result for the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.functions import slot_of
from rollcall.operators import attendance as att
from rollcall.operators import identity as idn
from rollcall.plans import attendance as ap
from rollcall.plans.jobs import read_register
from rollcall.schemas import REGISTER_KEY
from rollcall.sources.files import write_table
from rollcall.sources.tables import new_run_dir, read_table
from rollcall.sources.versions import commit_partitions, partition_folders

# Share of a course's sessions that a student must attend.
REQUIRED_SHARE = 0.75


def land_arrivals(deliveries: DataFrame, sightings: DataFrame, path: str) -> None:
    """Write the sightings by the date they arrived on (``received_on``), once for each such date."""
    arrived = deliveries.select("sighting_id", F.to_date("received_at").alias("received_on")).distinct()
    # Embeddings compress well, so file sizes understate the sightings: a merge join broadcasts neither side.
    write_table(sightings.hint("merge").join(arrived, "sighting_id"), path, ["received_on"])


def attended(checkins: DataFrame, sessions: DataFrame, taken: DataFrame) -> DataFrame:
    """Register rows (present 1) of slotted check-ins in the courses that their students take, repeats included.

    ``sessions`` has a row per class session of the term, a bounded table.
    """
    routed = checkins.join(F.broadcast(sessions), ["session_date", "slot"])
    return att.enrolled_only(routed, taken).select(*REGISTER_KEY, F.lit(1).alias("present"))


def blank_sheet(taken: DataFrame, sessions: DataFrame) -> DataFrame:
    """Register rows (present 0) of every session for every student who takes the course, repeats included."""
    return taken.join(F.broadcast(sessions), "course_id").select(*REGISTER_KEY, F.lit(0).alias("present"))


def close_night(
    spark: SparkSession, register_path: str, gallery: idn.StoredGallery, enrolments: DataFrame, sessions: DataFrame,
    arrivals: DataFrame, night: dt.date, start: dt.date = ap.TERM_START, through: dt.date | None = None,
) -> None:
    """Merge the sightings that arrived on ``night`` into the stored register.

    ``sessions`` (session_date, slot, course_id) are the term's classes;
    those from ``start`` to ``through`` (by default the night itself) that the
    register doesn't hold yet are opened with everyone absent. Only dates that are opened
    or corrected are rewritten, and readers see all of the night or nothing, so
    a failed run can simply be repeated. A mark is never taken back: running any
    night again leaves the same rows.
    """
    seen = arrivals.where((F.col("received_on") == F.lit(night)) & F.col("confirmed") & slot_of("ts").isNotNull())
    touched = {row[0] for row in seen.select(F.to_date("ts")).distinct().collect()}
    held = partition_folders(spark, register_path)
    term = [start + dt.timedelta(days=k) for k in range(((through or night) - start).days + 1)]
    dates = touched | {date for date in term if date.isoformat() not in held}
    if not dates:
        return
    sessions = sessions.where(F.col("session_date").isin(*dates)).select("session_date", "slot", "course_id")
    known = idn.confirmed_checkins(idn.label_sightings(seen, gallery, ap.TOLERANCE))
    rows = (
        read_register(spark, register_path, dates)
        .unionByName(blank_sheet(enrolments, sessions))
        .unionByName(attended(att.assign_slot(known), sessions, enrolments))
    )
    merged = rows.groupBy(*REGISTER_KEY).agg(F.max("present").alias("present"))
    commit_partitions(spark, merged, register_path, "session_date")


def register_nightly_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close every night on which sightings arrived into a new register, in order; return its rows after the last."""
    root = new_run_dir(spark, "nightly")
    gallery = idn.store_gallery(ap.gallery(spark, base_dir), f"{root}/gallery")
    write_table(read_table(spark, base_dir, "course_enrolments"), f"{root}/enrolments")
    land_arrivals(read_table(spark, base_dir, "sighting_deliveries"), read_table(spark, base_dir, "sightings"), f"{root}/arrivals")
    # Partitioned by date: picking a night's dates is pruning, and every night runs the same compiled code.
    write_table(ap.schedule(spark, base_dir), f"{root}/sessions", ["session_date"])
    enrolments, arrivals, sessions = (spark.read.parquet(f"{root}/{name}") for name in ("enrolments", "arrivals", "sessions"))
    nights = [row[0] for row in arrivals.select("received_on").distinct().orderBy("received_on").collect()]
    for night in nights:
        through = ap.TERM_END if night == nights[-1] else None  # the last run opens what is left of the term
        close_night(spark, f"{root}/register", gallery, enrolments, sessions, arrivals, night, through=through)
    return read_register(spark, f"{root}/register")


# --- reports over the final register ---------------------------------------------------------


def delivered_register(spark: SparkSession, base_dir: str, rule: str = "first") -> DataFrame:
    """The register after the last night, computed in one pass; ``rule`` picks the first or the nearest face."""
    delivered = read_table(spark, base_dir, "sighting_deliveries").select("sighting_id")
    seen = read_table(spark, base_dir, "sightings").where(F.col("confirmed") & slot_of("ts").isNotNull())
    known = idn.confirmed_checkins(idn.label_sightings(seen, ap.gallery(spark, base_dir), ap.TOLERANCE, rule))
    sessions = ap.schedule(spark, base_dir).select("session_date", "slot", "course_id")
    taken = read_table(spark, base_dir, "course_enrolments")
    marks = attended(att.assign_slot(known.join(delivered, "sighting_id", "left_semi")), sessions, taken)
    return blank_sheet(taken, sessions).unionByName(marks).groupBy(*REGISTER_KEY).agg(F.max("present").alias("present"))


def misattributed_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register entries that would differ if every sighting went to the nearest face instead of the first that fits.

    A look-alike who enrolled earlier takes the match, so one student is credited
    (``recorded`` 1, ``corrected`` 0) and the other missed (0 and 1).
    """
    recorded = delivered_register(spark, base_dir).withColumnRenamed("present", "recorded")
    corrected = delivered_register(spark, base_dir, "nearest").withColumnRenamed("present", "corrected")
    return recorded.join(corrected, list(REGISTER_KEY)).where("recorded != corrected")


def last_warnings(register: DataFrame, required: float = REQUIRED_SHARE) -> DataFrame:
    """When each student used up the absences that ``required`` attendance allows in a course, and when it went out of reach.

    Sessions of a course and student are at most the term's, so a window over
    them stays small.
    """
    term = Window.partitionBy("course_id", "student_id")
    absences = (
        register.withColumn("n", F.count("*").over(term))
        .withColumn("absences_allowed", F.col("n") - F.ceil(F.col("n") * F.lit(required)))
        .where("present = 0")
        .withColumn("nth", F.row_number().over(term.orderBy("session_date", "slot")))
    )
    last = absences.groupBy("course_id", "student_id", "absences_allowed").agg(
        F.count("*").alias("n_absent"),
        F.min(F.when(F.col("nth") == F.col("absences_allowed"), F.col("session_date"))).alias("warned_on"),
        F.min(F.when(F.col("nth") == F.col("absences_allowed") + 1, F.col("session_date"))).alias("lost_on"),
    )
    return last.where("n_absent >= absences_allowed").select("course_id", "student_id", "absences_allowed", "warned_on", "lost_on")


def attendance_last_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates of the last allowed absence and of the first one too many, per student and course."""
    return last_warnings(delivered_register(spark, base_dir))


# --- DuckDB reference SQL -----------------------------------------------------------------------


def _delivered_sql(name: str, student: str) -> str:
    """A register in which ``student`` (a column of the table ``labelled``) names who was seen."""
    return f"""{name} AS (
    SELECT e.course_id, e.student_id, s.session_date, s.slot, (c.student_id IS NOT NULL)::INT AS present
    FROM (SELECT DISTINCT course_id, student_id FROM course_enrolments) e JOIN schedule s ON e.course_id = s.course_id
    LEFT JOIN (SELECT DISTINCT {student} AS student_id, ts::DATE AS session_date, slot FROM labelled) c
    ON c.student_id = e.student_id AND c.session_date = s.session_date AND c.slot = s.slot
)"""


# Confirmed sightings in class slots that were delivered, with the first and the nearest student in tolerance.
_LABELLED = f"""{ap.REGISTER_CTE},
nearest AS (SELECT sighting_id, arg_min(student_id, (d, enrol_order, student_id)) AS nearest_id FROM pairs GROUP BY 1),
labelled AS (
    SELECT m.ts, m.student_id AS first_id, n.nearest_id, {ap.slot_sql('m.ts')} AS slot
    FROM matches m JOIN nearest n USING (sighting_id)
    WHERE m.confirmed AND sighting_id IN (SELECT sighting_id FROM sighting_deliveries)
)"""

REGISTER_NIGHTLY_CLOSE_SQL = f"WITH {_LABELLED}, {_delivered_sql('final', 'first_id')} SELECT * FROM final"

MISATTRIBUTED_ATTENDANCE_SQL = f"""WITH {_LABELLED}, {_delivered_sql('a', 'first_id')}, {_delivered_sql('b', 'nearest_id')}
SELECT a.course_id, a.student_id, a.session_date, a.slot, a.present AS recorded, b.present AS corrected
FROM a JOIN b USING (course_id, student_id, session_date, slot) WHERE a.present <> b.present
"""

# The k-th absence is found by position in the ordered list of a student's absences.
ATTENDANCE_LAST_WARNINGS_SQL = f"""WITH {_LABELLED}, {_delivered_sql('final', 'first_id')},
lists AS (
    SELECT course_id, student_id, count(*) - ceil(count(*) * {REQUIRED_SHARE})::BIGINT AS absences_allowed,
           list(session_date ORDER BY session_date, slot) FILTER (WHERE present = 0) AS missed
    FROM final GROUP BY 1, 2
)
SELECT course_id, student_id, absences_allowed, missed[absences_allowed] AS warned_on, missed[absences_allowed + 1] AS lost_on
FROM lists WHERE len(missed) >= absences_allowed AND len(missed) > 0
"""
