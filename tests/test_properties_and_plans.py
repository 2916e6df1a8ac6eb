"""Laws the reports must obey, and the shape of their physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from rollcall.catalog import all_queries
from rollcall.operators import reports
from rollcall.plans import attendance, records


def plan_text(df) -> str:
    """The executed physical plan; with adaptive execution, only its final form."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_shares_sum_to_one(spark, mid_dir):
    for df, col in (
        (records.approved_reason_share(spark, mid_dir), "probability"),
        (records.medical_pass_outcomes(spark, mid_dir), "probability"),
        (records.pass_reason_distribution(spark, mid_dir), "pct"),
    ):
        rows = df.collect()
        total = sum(r[col] for r in rows)
        scale = 100.0 if col == "pct" else 1.0
        assert abs(total - scale) <= len(rows) * 0.0051 * scale


def test_laws_between_reports(spark, odd_dir):
    low = records.low_performers_by_department(spark, odd_dir).collect()
    assert all(r.n_low <= r.total_students for r in low)
    summary = records.attendance_shortfall_summary(spark, odd_dir).collect()
    assert all(r.n_short <= r.n_students for r in summary)
    whole = {r.department_id: r.n_students for r in records.most_wanted_departments(spark, odd_dir).collect()}
    split = {r.department_id: r.n_students for r in records.most_wanted_departments_split(spark, odd_dir).collect()}
    assert all(split.get(k, v) >= v for k, v in whole.items())
    by_date = records.admission_trend_by_date(spark, odd_dir).groupBy("year").agg(F.sum("n_students").alias("n"))
    assert sorted(map(tuple, by_date.collect()), key=str) == sorted(map(tuple, records.admission_trend(spark, odd_dir).collect()), key=str)
    match = records.admission_choice_match(spark, odd_dir).collect()
    assert all(r.n_chosen <= r.n_admissions for r in match)


def test_unknown_exactly_when_first_match_is_unknown(spark, odd_dir):
    first = {r.sighting_id: r.student_id for r in attendance.identity_match(spark, odd_dir).collect()}
    near = {r.sighting_id: r.student_id for r in attendance.nearest_identity_match(spark, odd_dir).collect()}
    assert {k for k, v in first.items() if v == "Unknown"} == {k for k, v in near.items() if v == "Unknown"}


def test_six_papers_of_seventy_give_sixty(spark):
    marks = spark.createDataFrame([("S", f"P{i}", 70) for i in range(6)], "student_id string, paper_id string, marks int")
    exam = spark.createDataFrame([(f"P{i}", "Semester 1") for i in range(6)], "paper_id string, semester_name string")
    got = reports.student_semester_results(marks, exam).collect()
    assert [(r.n_papers, r.total_marks, r.percentage) for r in got] == [(6, 420, 60.0)]


def test_share_total_reuses_the_shuffle(spark, mid_dir):
    df = records.approved_reason_share(spark, mid_dir)
    df.collect()
    assert "ReusedExchange" in plan_text(df)


def test_average_attendance_scans_the_counts_once(spark, mid_dir):
    df = records.average_attendance(spark, mid_dir)
    df.collect()
    scans = re.findall(r"FileScan parquet \[student_id#\d+,A#", plan_text(df))
    assert len(scans) == 1


def test_senior_faculty_limits_each_department_before_the_shuffle(spark, mid_dir):
    df = records.senior_faculty(spark, mid_dir)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


@pytest.mark.parametrize(
    "name",
    [n for n in all_queries() if not n.endswith("_stream") and n not in (
        "records_ingest", "records_reports_run", "register_upsert", "attendance_day_close", "daily_sheet_export",
        "chart_data_export", "report_csv_export", "gallery_enrolment", "course_enrolment_seed", "lookalike_groups",
    )],
)
def test_no_cartesian_products(spark, small_dir, name):
    df = all_queries()[name](spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in text


def test_results_shuffle_the_marks_once(spark):
    """Only the exchange by student carries marks; sums per student and semester reuse it."""
    # Made-up marks: a repeated row, a re-sit and a second student.
    rows = [("s1", "p1", "SEM1", 40), ("s1", "p1", "SEM1", 40), ("s1", "p1", "SEM1", 50), ("s2", "p1", "SEM1", 30)]
    results = spark.createDataFrame(rows, "student_id string, paper_id string, semester_name string, marks int")
    totals = reports.student_semester_results(results, results)
    assert sorted((r["student_id"], r["total_marks"]) for r in totals.collect()) == [("s1", 90), ("s2", 30)]
    assert plan_text(reports.student_paper_totals(results)).count("Exchange") == 1
