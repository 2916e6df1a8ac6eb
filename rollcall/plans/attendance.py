"""Identity and attendance queries over a folder of raw input tables.

Each query function takes ``(spark, base_dir)`` and returns a lazy DataFrame.
The chain is: gallery -> identity match -> confirmed check-ins -> slots ->
daily sheet -> scheduled classes -> routed flags -> course register.
Queries that need the term's register compute it lazily with the same
operators the register job writes with, so they match its stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import slot_of
from rollcall.operators import attendance as att
from rollcall.operators import identity as idn
from rollcall.sources.tables import read_table

# Face-match tolerance of the deployed recognition model.
TOLERANCE = 0.6
# The teaching term covered by the sheets and registers.
TERM_START = dt.date(2024, 1, 8)
TERM_END = dt.date(2024, 3, 31)


# --- shared inputs ---------------------------------------------------------------


def gallery(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recognition gallery: each enrolled student's first valid template."""
    return idn.enrol_gallery(read_table(spark, base_dir, "face_templates"))


def matches(spark: SparkSession, base_dir: str, rule: str = "first") -> DataFrame:
    """Each distinct sighting labelled with a student or Unknown."""
    return idn.match_identity(read_table(spark, base_dir, "sightings"), gallery(spark, base_dir), TOLERANCE, rule)


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sighting row labelled (copies included), before deduplication."""
    return idn.label_sightings(read_table(spark, base_dir, "sightings"), gallery(spark, base_dir), TOLERANCE)


def checkins(spark: SparkSession, base_dir: str, wanted: Column | None = None) -> DataFrame:
    """Confirmed check-ins, of all sightings or of the wanted ones.

    Sightings are filtered before their faces are matched, the expensive step.
    Re-sent copies are identical rows, so they are folded by a hash
    ``distinct`` at the end, which keeps that shuffle to the recognised rows.
    """
    seen = read_table(spark, base_dir, "sightings").where("confirmed")
    if wanted is not None:
        seen = seen.where(wanted)
    return idn.confirmed_checkins(idn.label_sightings(seen, gallery(spark, base_dir), TOLERANCE)).distinct()


def slotted(spark: SparkSession, base_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Check-ins within a class slot, optionally only those of the dates ``start`` to ``end``."""
    wanted = slot_of("ts").isNotNull()
    if start is not None:
        wanted &= F.col("ts") >= F.lit(start.isoformat()).cast("timestamp_ntz")
    if end is not None:
        wanted &= F.col("ts") < F.lit((end + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return att.assign_slot(checkins(spark, base_dir, wanted))


def sheet(spark: SparkSession, base_dir: str, start: dt.date = TERM_START, end: dt.date = TERM_END) -> DataFrame:
    """Daily attendance sheets for the dates given."""
    roster = read_table(spark, base_dir, "roll_list")
    return att.daily_sheet(roster, slotted(spark, base_dir, start, end), start, end)


def schedule(spark: SparkSession, base_dir: str, start: dt.date = TERM_START, end: dt.date = TERM_END) -> DataFrame:
    """The course taught in each slot of each date."""
    return att.scheduled_classes(read_table(spark, base_dir, "timetable"), att.class_dates(spark, start, end))


def routed(spark: SparkSession, base_dir: str, start: dt.date = TERM_START, end: dt.date = TERM_END) -> DataFrame:
    """Sheet flags routed to the courses taught in each slot."""
    return att.route_to_courses(sheet(spark, base_dir, start, end), schedule(spark, base_dir, start, end))


def enrolments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every timetabled course seeded with the whole roll list."""
    return att.init_enrolments(read_table(spark, base_dir, "roll_list"), read_table(spark, base_dir, "timetable"))


def term_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """The register the term's job stores: routed flags of enrolled students."""
    return att.enrolled_only(routed(spark, base_dir), enrolments(spark, base_dir))


# --- identity ----------------------------------------------------------------------


def identity_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sightings labelled with the first enrolled student within tolerance, or Unknown."""
    return matches(spark, base_dir)


def nearest_identity_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sightings labelled with the nearest enrolled student within tolerance, with the distance."""
    return matches(spark, base_dir, "nearest").select("sighting_id", "student_id", "distance")


def approximate_identity_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-face labels by locality-sensitive sketches of the faces."""
    return idn.approximate_match(read_table(spark, base_dir, "sightings"), gallery(spark, base_dir), TOLERANCE)


def centroid_gallery(spark: SparkSession, base_dir: str) -> DataFrame:
    """A gallery of per-student mean embeddings."""
    return idn.centroid_gallery(read_table(spark, base_dir, "face_templates"))


def template_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students whose templates disagree or whose face is near another's."""
    templates = read_table(spark, base_dir, "face_templates")
    return idn.template_quality_audit(templates, idn.enrol_gallery(templates), TOLERANCE)


def lookalike_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of students whose reference faces are within tolerance."""
    return idn.lookalike_groups(gallery(spark, base_dir), TOLERANCE)


def match_tolerance_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tolerance minimising false accepts plus false rejects."""
    templates = read_table(spark, base_dir, "face_templates")
    return idn.calibrate_tolerance(templates, idn.enrol_gallery(templates))


def confirmed_checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recognised sightings confirmed by a person."""
    return checkins(spark, base_dir)


def unknown_sightings_by_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrecognised sightings per date and slot (0 outside every slot)."""
    unknown = labels(spark, base_dir).where(F.col("student_id") == idn.UNKNOWN)
    return att.unknown_by_slot(unknown.select("sighting_id", "ts", "student_id").distinct())


def unknown_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unrecognised people at the camera, told apart, with a reference face for each."""
    return idn.unknown_people(read_table(spark, base_dir, "sightings"), gallery(spark, base_dir), TOLERANCE)


def daily_campus_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last confirmed check-in per student and day."""
    return att.daily_campus_span(checkins(spark, base_dir))


# --- slots, sheets and routing --------------------------------------------------------


def slot_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed check-ins placed in their class slot; others dropped."""
    return slotted(spark, base_dir).select("sighting_id", "student_id", "ts", "session_date", "slot")


def approximate_daily_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct students checked in per day."""
    return att.approximate_daily_headcount(slotted(spark, base_dir))


def off_roster_checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins of recognised students who are not on the roll list."""
    return att.off_roster_checkins(slotted(spark, base_dir), read_table(spark, base_dir, "roll_list"))


def daily_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The term's daily sheets: 0/1 per slot for every rostered or checked-in student."""
    return sheet(spark, base_dir).select("session_date", "student_id", "slot1", "slot2", "slot3")


def scheduled_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The course taught in each slot of each term date."""
    return schedule(spark, base_dir)


def course_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sheet row's flags routed to the course taught in that slot."""
    return routed(spark, base_dir)


def course_enrolment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seeded enrolment of every course, not written to storage."""
    return enrolments(spark, base_dir)


# --- register reports ----------------------------------------------------------------


def course_session_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence rate of every held class session."""
    return att.register_sessions(term_register(spark, base_dir))


def weekly_course_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly presence rate per course."""
    return att.weekly_presence(term_register(spark, base_dir))


def student_course_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each enrolled student's term attendance per course, with classes still needed."""
    return att.student_course_attendance(term_register(spark, base_dir))


def register_shortfall_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course, enrolled students below 75 percent of held sessions."""
    return att.register_shortfall_summary(att.student_course_attendance(term_register(spark, base_dir)))


def session_absentees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absent enrolled students per held session."""
    return att.session_absentees(term_register(spark, base_dir))


def term_dates() -> list[dt.date]:
    """Every date of the term, as Python dates."""
    n = (TERM_END - TERM_START).days
    return [TERM_START + dt.timedelta(days=i) for i in range(n + 1)]



# --- DuckDB reference SQL ----------------------------------------------------------------
# The same results stated in SQL over the input tables, used by the tests.

_VALID = "(embedding IS NOT NULL AND len(embedding) = 128 AND list_count(embedding) = 128)"


def _dist(a: str, b: str) -> str:
    return f"sqrt(list_sum(list_transform(list_zip({a}, {b}), lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) ^ 2)))"


GALLERY_CTE = f"""
tmpl AS (SELECT *, {_VALID} AS ok FROM face_templates),
gallery AS (
    SELECT student_id, min(enrol_order) AS enrol_order,
           arg_min(embedding, face_index) FILTER (WHERE ok) AS embedding
    FROM tmpl GROUP BY student_id HAVING count(*) FILTER (WHERE ok) > 0
)"""

MATCHES_CTE = f"""{GALLERY_CTE},
s AS (SELECT DISTINCT ON (sighting_id) sighting_id, ts, confirmed, embedding, {_VALID} AS ok FROM sightings),
pairs AS (
    SELECT s.sighting_id, g.student_id, g.enrol_order, {_dist('s.embedding', 'g.embedding')} AS d
    FROM s JOIN gallery g ON s.ok AND {_dist('s.embedding', 'g.embedding')} <= {TOLERANCE}
),
first_pick AS (SELECT sighting_id, arg_min(student_id, (enrol_order, student_id)) AS student_id FROM pairs GROUP BY 1),
matches AS (
    SELECT s.sighting_id, s.ts, s.confirmed, coalesce(f.student_id, 'Unknown') AS student_id
    FROM s LEFT JOIN first_pick f USING (sighting_id)
),
checkins AS (SELECT sighting_id, student_id, ts FROM matches WHERE confirmed AND student_id <> 'Unknown')"""


def slot_sql(ts: str, otherwise: str = "NULL") -> str:
    m = f"(epoch_us({ts}) - epoch_us(date_trunc('day', {ts})))"
    parts = []
    for n, a, b in ((1, "08:00:00", "10:00:00"), (2, "10:20:00", "12:20:00"), (3, "14:00:00", "16:00:00")):
        parts.append(
            f"WHEN {m} BETWEEN epoch_us(TIME '{a}') AND epoch_us(TIME '{b}') THEN {n}"
        )
    return f"(CASE {' '.join(parts)} ELSE {otherwise} END)"


SLOTTED_CTE = f"""{MATCHES_CTE},
slotted AS (
    SELECT * FROM (SELECT sighting_id, student_id, ts, CAST(ts AS DATE) AS session_date,
                          {slot_sql('ts')} AS slot FROM checkins) x
    WHERE slot IS NOT NULL
)"""

REGISTER_CTE = f"""{SLOTTED_CTE},
dates AS (
    SELECT CAST(d AS DATE) AS session_date, dayname(d) AS day
    FROM range(TIMESTAMP '{TERM_START}', TIMESTAMP '{TERM_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
roster AS (SELECT DISTINCT student_id FROM roll_list),
sheet AS (
    SELECT session_date, student_id, max(f1) AS slot1, max(f2) AS slot2, max(f3) AS slot3 FROM (
        SELECT d.session_date, r.student_id, 0 AS f1, 0 AS f2, 0 AS f3 FROM dates d CROSS JOIN roster r
        UNION ALL
        SELECT session_date, student_id, (slot = 1)::INT, (slot = 2)::INT, (slot = 3)::INT FROM slotted
        WHERE session_date BETWEEN DATE '{TERM_START}' AND DATE '{TERM_END}'
    ) u GROUP BY session_date, student_id
),
weekly AS (
    SELECT day, 1 AS slot, slot1 AS course_id FROM timetable UNION ALL
    SELECT day, 2, slot2 FROM timetable UNION ALL
    SELECT day, 3, slot3 FROM timetable
),
schedule AS (
    SELECT d.session_date, d.day, w.slot, w.course_id FROM dates d JOIN weekly w ON d.day = w.day
    WHERE w.course_id IS NOT NULL
),
routed AS (
    SELECT c.course_id, s.student_id, s.session_date, c.slot,
           CASE c.slot WHEN 1 THEN s.slot1 WHEN 2 THEN s.slot2 WHEN 3 THEN s.slot3 END AS present
    FROM sheet s JOIN schedule c ON s.session_date = c.session_date
),
courses AS (SELECT DISTINCT course_id FROM weekly WHERE course_id IS NOT NULL),
enrolments AS (
    SELECT c.course_id, r.student_id, r.student_name
    FROM courses c CROSS JOIN (SELECT DISTINCT student_id, student_name FROM roll_list) r
),
register AS (
    SELECT * FROM routed
    WHERE (course_id, student_id) IN (SELECT (course_id, student_id) FROM enrolments)
)"""

GALLERY_ENROLMENT_SQL = f"WITH {GALLERY_CTE} SELECT student_id, enrol_order, embedding FROM gallery"
IDENTITY_MATCH_SQL = f"WITH {MATCHES_CTE} SELECT sighting_id, ts, confirmed, student_id FROM matches"
CONFIRMED_CHECKINS_SQL = f"WITH {MATCHES_CTE} SELECT * FROM checkins"
SLOT_ASSIGNMENT_SQL = f"WITH {SLOTTED_CTE} SELECT sighting_id, student_id, ts, session_date, slot FROM slotted"
DAILY_SHEET_SQL = f"WITH {REGISTER_CTE} SELECT session_date, student_id, slot1, slot2, slot3 FROM sheet"
SCHEDULED_CLASSES_SQL = f"WITH {REGISTER_CTE} SELECT session_date, day, slot, course_id FROM schedule"
COURSE_ROUTING_SQL = f"WITH {REGISTER_CTE} SELECT course_id, student_id, session_date, slot, present FROM routed"
COURSE_ENROLMENT_SQL = f"WITH {REGISTER_CTE} SELECT course_id, student_id, student_name FROM enrolments"
ATTENDANCE_DAY_CLOSE_SQL = f"WITH {REGISTER_CTE} SELECT course_id, student_id, session_date, slot, present FROM register"

NEAREST_IDENTITY_MATCH_SQL = f"""WITH {MATCHES_CTE},
near AS (SELECT sighting_id, arg_min(student_id, (d, enrol_order, student_id)) AS student_id, min(d) AS distance
         FROM pairs GROUP BY 1)
SELECT s.sighting_id, coalesce(n.student_id, 'Unknown') AS student_id, n.distance
FROM s LEFT JOIN near n USING (sighting_id)
"""

UNKNOWN_SIGHTINGS_BY_SLOT_SQL = f"""WITH {MATCHES_CTE}
SELECT CAST(ts AS DATE) AS session_date, {slot_sql('ts', '0')} AS slot, count(*) AS n_unknown
FROM matches WHERE student_id = 'Unknown' GROUP BY 1, 2
"""

DAILY_CAMPUS_SPAN_SQL = f"""WITH {MATCHES_CTE}
SELECT student_id, CAST(ts AS DATE) AS session_date, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_checkins
FROM checkins GROUP BY 1, 2
"""

OFF_ROSTER_CHECKINS_SQL = f"""WITH {SLOTTED_CTE}
SELECT student_id, count(*) AS n_checkins, min(session_date) AS first_date, max(session_date) AS last_date
FROM slotted WHERE student_id NOT IN (SELECT student_id FROM roll_list WHERE student_id IS NOT NULL)
GROUP BY student_id
"""

COURSE_SESSION_RATES_SQL = f"""WITH {REGISTER_CTE}
SELECT course_id, session_date, slot, count(*) AS n_enrolled, sum(present) AS n_present,
       sum(present) / count(*) AS rate
FROM register GROUP BY 1, 2, 3
"""

WEEKLY_COURSE_PRESENCE_SQL = f"""WITH {REGISTER_CTE}
SELECT course_id, CAST(date_trunc('week', session_date) AS DATE) AS week_start, count(*) AS n_rows,
       sum(present) AS n_present, sum(present) / count(*) AS rate
FROM register GROUP BY 1, 2
"""

_STUDENT_COURSE = f"""
sca AS (
    SELECT course_id, student_id, count(*) AS sessions_held, sum(present) AS sessions_present
    FROM register GROUP BY 1, 2
),
scp AS (
    SELECT *, (CASE WHEN sessions_held > 0 THEN ((2 * 10000 * CAST(sessions_present AS HUGEINT) + sessions_held)
               // (2 * CAST(sessions_held AS HUGEINT))) / 100.0 END) AS percentage,
           greatest(CAST(ceil(0.75 * sessions_held) AS BIGINT) - sessions_present, 0) AS must_attend
    FROM sca
)"""

STUDENT_COURSE_ATTENDANCE_SQL = f"""WITH {REGISTER_CTE}, {_STUDENT_COURSE}
SELECT course_id, student_id, sessions_held, sessions_present, percentage, must_attend FROM scp
"""

REGISTER_SHORTFALL_SUMMARY_SQL = f"""WITH {REGISTER_CTE}, {_STUDENT_COURSE}
SELECT course_id, count(*) AS n_students, count(*) FILTER (WHERE percentage < 75) AS n_short FROM scp GROUP BY 1
"""

SESSION_ABSENTEES_SQL = f"""WITH {REGISTER_CTE}
SELECT course_id, session_date, slot, count(*) AS n_absent, list_sort(list_distinct(list(student_id))) AS absent_students
FROM register WHERE present = 0 GROUP BY 1, 2, 3
"""

CENTROID_GALLERY_SQL = f"""WITH tmpl AS (SELECT *, {_VALID} AS ok FROM face_templates),
orders AS (SELECT student_id, min(enrol_order) AS enrol_order FROM tmpl GROUP BY 1),
coords AS (
    SELECT student_id, i, avg(embedding[i]::DOUBLE) AS m, count(*) AS n
    FROM tmpl, range(1, 129) r(i) WHERE ok GROUP BY 1, 2
)
SELECT c.student_id, o.enrol_order, max(c.n) AS n_templates, list(c.m::FLOAT ORDER BY c.i) AS centroid
FROM coords c JOIN orders o USING (student_id) GROUP BY c.student_id, o.enrol_order
"""

TEMPLATE_QUALITY_AUDIT_SQL = f"""WITH {GALLERY_CTE},
v AS (SELECT * FROM tmpl WHERE ok),
cnt AS (SELECT student_id, count(*) AS n FROM v GROUP BY 1),
spread AS (
    SELECT a.student_id, max({_dist('a.embedding', 'b.embedding')}) AS m
    FROM v a JOIN v b ON a.student_id = b.student_id AND a.face_index < b.face_index GROUP BY 1
),
near AS (
    SELECT a.student_id, arg_min(b.student_id, ({_dist('a.embedding', 'b.embedding')}, b.student_id)) AS other,
           min({_dist('a.embedding', 'b.embedding')}) AS d
    FROM gallery a JOIN gallery b ON a.student_id <> b.student_id GROUP BY 1
)
SELECT g.student_id, coalesce(cnt.n, 0) AS n_templates, coalesce(spread.m, 0.0) AS max_self_distance,
       near.other AS nearest_other_id, near.d AS nearest_other_distance,
       (coalesce(spread.m, 0.0) > {TOLERANCE} OR coalesce(near.d <= {TOLERANCE}, false)) AS flagged
FROM gallery g LEFT JOIN cnt USING (student_id) LEFT JOIN spread USING (student_id) LEFT JOIN near USING (student_id)
"""

MATCH_TOLERANCE_CALIBRATION_SQL = f"""WITH {GALLERY_CTE},
v AS (SELECT * FROM tmpl WHERE ok),
gen AS (SELECT {_dist('a.embedding', 'b.embedding')} AS d FROM v a JOIN v b
        ON a.student_id = b.student_id AND a.face_index < b.face_index),
imp AS (SELECT {_dist('v.embedding', 'g.embedding')} AS d FROM v JOIN gallery g ON v.student_id <> g.student_id),
ts AS (SELECT (30 + i) / 100.0 AS t FROM range(0, 71) r(i)),
counts AS (
    SELECT t, (SELECT count(*) FROM gen) AS n_genuine, (SELECT count(*) FROM imp) AS n_impostor,
           (SELECT count(*) FILTER (WHERE d <= t) FROM imp) AS accepted,
           (SELECT count(*) FILTER (WHERE d > t) FROM gen) AS rejected
    FROM ts
)
SELECT t AS tolerance, coalesce(accepted / nullif(n_impostor, 0), 0.0) AS false_accept_rate,
       coalesce(rejected / nullif(n_genuine, 0), 0.0) AS false_reject_rate, n_genuine, n_impostor
FROM counts ORDER BY accepted::hugeint * greatest(n_genuine, 1) + rejected::hugeint * greatest(n_impostor, 1), t LIMIT 1
"""

# Connected components by recursive reachability over the links.
LOOKALIKE_GROUPS_SQL = f"""WITH RECURSIVE {GALLERY_CTE},
links AS (
    SELECT a.student_id AS src, b.student_id AS dst FROM gallery a JOIN gallery b
    ON a.student_id <> b.student_id AND {_dist('a.embedding', 'b.embedding')} <= {TOLERANCE}
),
reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
grp AS (SELECT src AS student_id, least(src, min(dst)) AS group_id FROM reach GROUP BY src),
sizes AS (SELECT group_id, count(*) AS group_size FROM grp GROUP BY group_id)
SELECT g.student_id, g.group_id, s.group_size FROM grp g JOIN sizes s USING (group_id)
"""
