"""Queries about single students and about how many are away, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import reports, students
from rollcall.plans import records
from rollcall.plans.sql_fragments import ADMISSIONS_CTE, LONG_CTE, MARKS_CTE, RESULTS_CTE, SHORT_PCT_EXPR
from rollcall.sources.tables import read_table

# The forecast learns from one cohort and serves the next.
PAST_COHORT, COHORT = "SID2013", "SID2014"
KNOWN_SEMESTERS, FORECAST_SEMESTER = [f"Semester {k}" for k in range(1, 5)], "Semester 5"


def daily_students_away(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many students are off campus on a used gate pass on each date."""
    return students.students_away(read_table(spark, base_dir, "gate_passes"))


DAILY_STUDENTS_AWAY_SQL = """
SELECT CAST(d AS DATE) AS away_date, count(DISTINCT student_id) AS n_students
FROM (SELECT student_id, unnest(generate_series(paf_date::TIMESTAMP, pat_date::TIMESTAMP, INTERVAL 1 DAY)) AS d
      FROM gate_passes WHERE use_status = 'Used' AND student_id IS NOT NULL) p
GROUP BY 1
"""


def student_record_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per admitted student: departments, results, short papers, approved passes and suspensions."""
    return students.record_cards(
        records.admissions(spark, base_dir),
        records.semester_results(spark, base_dir),
        reports.attendance_shortfall(records.long_attendance(spark, base_dir)),
        read_table(spark, base_dir, "gate_passes"),
        read_table(spark, base_dir, "disciplinary_cases"),
    )


STUDENT_RECORD_CARD_SQL = f"""
WITH {ADMISSIONS_CTE}, {MARKS_CTE}, {RESULTS_CTE}, {LONG_CTE}
SELECT a.student_id, string_agg(DISTINCT a.department_admission, ',' ORDER BY a.department_admission) AS departments,
       (SELECT count(*) FROM results r WHERE r.student_id = a.student_id) AS n_semesters,
       (SELECT avg(total_marks / 7) FROM results r WHERE r.student_id = a.student_id) AS mean_percentage,
       (SELECT count(DISTINCT paper_id) FROM long l WHERE l.student_id = a.student_id AND {SHORT_PCT_EXPR} < 75) AS n_short_papers,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM gate_passes) p
        WHERE p.student_id = a.student_id AND approval_status = 'Approved') AS n_approved_passes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM disciplinary_cases) c WHERE c.student_id = a.student_id) AS n_suspensions
FROM admissions a GROUP BY a.student_id
"""


def semester_result_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifth-semester percentages of a cohort, forecast from its first four semesters."""
    student = F.col("student_id")
    return students.forecast_results(
        records.semester_results(spark, base_dir), student.contains(PAST_COHORT), student.contains(COHORT), KNOWN_SEMESTERS, FORECAST_SEMESTER
    )
