"""Record cards, forecasts and students away: reference SQL and hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rollcall.operators import students
from rollcall.plans import records
from rollcall.plans import students as plans
from rollcall.schemas import RAW_SCHEMAS


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query, sql", [(plans.daily_students_away, plans.DAILY_STUDENTS_AWAY_SQL), (plans.student_record_card, plans.STUDENT_RECORD_CARD_SQL)]
)
def test_matches_reference_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql, digits=6)


def test_overlapping_and_repeated_passes_count_a_student_once(spark):
    def stay(student, first, last, status="Used"):
        days = [d and dt.date(2024, 1, d) for d in (first, last)]
        return student, "", "", *days, "", "", "", status, "", ""

    rows = [stay("a", 1, 3), stay("a", 2, 2), stay("a", 3, 5), stay("a", 3, 5), stay("b", 5, 5), stay("b", 9, 8), stay("a", 8, 8),
            stay("c", 1, 9, "used"), stay(None, 1, 9), stay("c", None, 9), stay("c", 1, None)]
    got = students.students_away(spark.createDataFrame(rows, RAW_SCHEMAS["gate_passes"])).collect()
    assert {r.away_date.day: r.n_students for r in got} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 8: 1} and len(got) == 6


def errors(rows, guess):
    return sum(abs(guess(r) - r.actual_percentage) for r in rows)


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_forecast_beats_the_mean(spark, request, which):
    base = request.getfixturevalue(which)
    results = records.semester_results(spark, base)
    past = results.where("student_id like '%SID2013%' and semester_name = 'Semester 5'").agg(F.count("*"), F.avg("percentage")).first()
    got = plans.semester_result_forecast(spark, base).collect()
    early = results.where("student_id like '%SID2014%'").where(F.col("semester_name").isin(plans.KNOWN_SEMESTERS))
    assert len(got) == early.select("student_id").distinct().count() and all(abs(r.predicted_percentage) < 1e4 for r in got)
    known = [r for r in got if r.actual_percentage is not None]
    if past[0] >= 40:
        assert errors(known, lambda r: r.predicted_percentage) < errors(known, lambda r: past[1])


def test_forecast_finds_a_rule_and_survives_gaps(spark):
    # Made-up results: the fifth semester is 10 points above the second, and semesters are missing.
    rows = []
    for k in range(60):
        marks = [50 + k % 7, 40 + k % 11, 60 + k % 5, 55 + k % 3]
        cohort = "SID2013" if k < 50 else "SID2014"
        rows += [(f"{cohort}{k}", f"Semester {s + 1}", float(m)) for s, m in enumerate(marks) if not (k >= 58 and s != 1)]
        rows.append((f"{cohort}{k}", "Semester 5", marks[1] + 10.0))
    results = spark.createDataFrame(rows, "student_id string, semester_name string, percentage double")

    def forecast(table):
        student = F.col("student_id")
        args = (student.contains("SID2013"), student.contains("SID2014"), plans.KNOWN_SEMESTERS, "Semester 5")
        return {r.student_id: r.predicted_percentage for r in students.forecast_results(table, *args).collect()}

    got = forecast(results)
    assert len(got) == 10 and all(abs(got[f"SID2014{k}"] - (50 + k % 11)) < 3 for k in range(50, 58))
    hidden = results.where("not (student_id like 'SID2014%' and semester_name = 'Semester 5')")
    assert forecast(hidden) == pytest.approx(got)
    assert forecast(results.where("student_id like 'SID2014%'"))["SID201458"] == 40 + 58 % 11
