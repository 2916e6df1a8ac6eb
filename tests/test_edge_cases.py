"""Hand-built rows for the semantic decisions of the cleaning, reports and attendance steps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.functions import iso_date, ratio_half_up, slot_of
from rollcall.operators import attendance as att
from rollcall.operators import prepare, quality, reports
from rollcall.schemas import RAW_SCHEMAS


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_iso_dates_keep_calendar_day_and_reject_other_layouts(spark):
    df = spark.createDataFrame(
        [("1965-03-02T00:00:00Z",), ("2001-12-31",), ("31/12/2001",), ("2001-02-30",), ("2001-1-5",), (None,)], "x string"
    )
    got = [r[0] for r in df.select(iso_date("x")).collect()]
    assert got == [dt.date(1965, 3, 2), dt.date(2001, 12, 31), None, None, None, None]


def test_half_up_rounding_is_exact_on_decimal_halves(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (2, 3), (5, 0)], "a int, b int")
    got = [r[0] for r in df.select(ratio_half_up("a", "b", 2)).collect()]
    assert got == [0.58, 0.13, 0.67, None]


def test_clean_keys_is_idempotent(spark):
    df = spark.createDataFrame([("e1", "IDEPT1234\r"), ("e2", "IDEPT1234-ADJ"), ("e3", "ID"), ("e4", None)], "employee_id string, department_id string")
    once = prepare.clean_keys(df, {"department_id": 9})
    twice = prepare.clean_keys(once, {"department_id": 9})
    assert rows(once) == rows(twice) == [("e1", "IDEPT1234"), ("e2", "IDEPT1234"), ("e3", "ID"), ("e4", None)]


def test_approved_share_is_share_of_approvals_not_approval_rate(spark):
    # Reason X: 2 approved of 10 requests; reason Y: 1 approved of 1.
    data = [("s", "X", "Approved")] * 2 + [("s", "X", "Rejected")] * 8 + [("s", "Y", "Approved")]
    passes = spark.createDataFrame(data, "student_id string, reason string, approval_status string")
    assert rows(reports.approved_reason_share(passes)) == [("X", 0.667), ("Y", 0.333)]
    assert rows(reports.best_pass_reason(passes)) == [("X", 0.667)]
    rate = rows(reports.pass_approval_rate_by_reason(passes), "reason", "approval_rate")
    assert rate == [("X", 0.2), ("Y", 1.0)]


def test_substance_keywords_match_any_case_and_count_incidents(spark):
    cases = spark.createDataFrame(
        [("S1", "Alcohol use"), ("S1", "CIGARETTE use"), ("S2", "alcohol"), ("S3", None)], "student_id string, reason string"
    )
    adm = spark.createDataFrame([("S1", "IDEPT0001")], "student_id string, department_admission string")
    assert rows(reports.substance_incidents_by_department(cases, adm)) == [("IDEPT0001", 2)]


def test_choice_list_collapses_sorted_and_whole_list_matches_no_department(spark):
    req = spark.createDataFrame(
        [("S1", "2014-07-01T00:00:00Z", None, "IDEPT0002", "IDEPT0009\r"),
         ("S1", "2014-07-01T00:00:00Z", None, "IDEPT0001", "IDEPT0009"),
         ("S1", "2014-07-01T00:00:00Z", None, "IDEPT0002", "IDEPT0009"),
         ("S2", "2014-07-01T00:00:00Z", None, None, "IDEPT0009")],
        RAW_SCHEMAS["admission_requests"],
    )
    adm = prepare.collapse_admissions(req)
    assert rows(adm, "student_id", "department_choices") == [("S1", "IDEPT0001,IDEPT0002"), ("S2", None)]
    depts = spark.createDataFrame([("IDEPT0001", "One"), ("IDEPT0002", "Two")], "department_id string, department_name string")
    assert reports.most_wanted_departments(adm, depts).count() == 0
    split = rows(reports.most_wanted_departments(adm, depts, split_choices=True))
    assert split == [("IDEPT0001", "One", 1), ("IDEPT0002", "Two", 1)]


def test_top_k_breaks_ties_by_smaller_id(spark):
    adm = spark.createDataFrame([(f"S{i}", f"IDEPT000{i}") for i in range(6)], "student_id string, department_admission string")
    got = [r[0] for r in reports.smallest_departments(adm).collect()]
    assert got == [f"IDEPT000{i}" for i in range(5)]


def test_semester_topper_ties_go_to_smaller_student_and_divisor_is_seven(spark):
    results = spark.createDataFrame(
        [("B", "Semester 1", 600), ("A", "Semester 1", 600), ("C", "Semester 1", 420)],
        "student_id string, semester_name string, total_marks long",
    ).withColumn("percentage", ratio_half_up("total_marks", F.lit(7), 2))
    assert rows(reports.semester_toppers(results)) == [("Semester 1", "A", 85.71)]


def test_senior_faculty_keeps_ties_and_null_joins_first(spark):
    staff = spark.createDataFrame(
        [("E1", dt.date(2019, 12, 31), "D1"), ("E2", dt.date(2019, 12, 31), "D1"), ("E3", dt.date(2020, 5, 1), "D1"),
         ("E4", None, "D2"), ("E5", dt.date(2001, 1, 1), "D2")],
        "employee_id string, doj date, department_id string",
    )
    got = rows(reports.senior_faculty(staff, dt.date(2020, 1, 1)), "department_id", "employee_id", "working_for")
    assert got == [("D1", "E1", 1), ("D1", "E2", 1), ("D2", "E4", None)]


def test_attendance_shortfall_uses_rounded_percentage(spark):
    long = spark.createDataFrame(
        [("s1", "P", 68, 91), ("s2", "P", 69, 91), ("s3", "P", 3, 4), ("s4", "P", None, 91), ("s5", "Q", 0, 0)],
        "student_id string, paper_id string, attended int, total_classes int",
    )
    got = rows(reports.attendance_shortfall(long))
    assert got == [("P", "s1", 68, 74.73, 1)]
    totals = spark.createDataFrame([("P", 91, "A"), ("Q", 0, "B")], RAW_SCHEMAS["paper_totals"])
    summary = rows(reports.attendance_shortfall_summary(long, totals))
    assert summary == [("P", 1, 4), ("Q", 0, 1)]


def test_average_attendance_counts_null_as_zero(spark):
    long = spark.createDataFrame([("s1", "P", 10, 50), ("s2", "P", None, 50)], "student_id string, paper_id string, attended int, total_classes int")
    totals = spark.createDataFrame([("P", 50, "A")], RAW_SCHEMAS["paper_totals"])
    assert rows(reports.average_attendance(long, totals)) == [("P", 5.0)]


def test_admission_trend_by_year_and_by_date(spark):
    adm = spark.createDataFrame(
        [("S1", dt.date(2014, 7, 1), "IDEPT2856"), ("S2", dt.date(2014, 7, 15), "IDEPT2856"), ("S3", dt.date(2015, 7, 1), "IDEPT1111")],
        "student_id string, doa date, department_admission string",
    )
    assert rows(reports.admission_trend(adm, "IDEPT2856")) == [(2014, 2)]
    assert len(rows(reports.admission_trend(adm, "IDEPT2856", grain="date"))) == 2


def test_low_performers_keep_cohort_total_including_students_without_marks(spark):
    marks = spark.createDataFrame(
        [("SID2014001", "SEMI0050001", 560), ("SID2014002", "SEMI0050001", 561), ("SID2014004", "SEMI0050001", 100)],
        "student_id string, paper_id string, marks int",
    )
    adm = spark.createDataFrame(
        [("SID2014001", "D1"), ("SID2014002", "D1"), ("SID2014003", "D1"), ("SID2014004", "D2")],
        "student_id string, department_admission string",
    )
    got = rows(reports.low_performers_by_department(marks, adm))
    assert got == [("D1", 1, 3), ("D2", 1, 1)]


def test_key_violations_report_repeats_and_nulls(spark):
    df = spark.createDataFrame([("a", "p"), ("a", "p"), (None, "q"), ("b", "q")], "student_id string, paper_id string")
    got = {(r.table_name, tuple(r.key_values), r.n_rows) for r in quality.primary_key_violations(
        [("marks", df, ["student_id", "paper_id"])]).collect()}
    assert got == {("marks", ("a", "p"), 2), ("marks", (None, "q"), 1)}


def test_slot_bounds_are_inclusive_to_the_microsecond(spark):
    ts = ["2024-01-08 08:00:00", "2024-01-08 10:00:00", "2024-01-08 10:00:00.000001", "2024-01-08 10:20:00", "2024-01-08 16:00:00.000001"]
    df = spark.createDataFrame([(t,) for t in ts], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
    assert [r[0] for r in df.select(slot_of("ts")).collect()] == [1, 1, None, 2, None]


def test_daily_sheet_marks_once_and_keeps_off_roster_students(spark):
    # Made-up roster ids and names.
    roster = spark.createDataFrame([("R1", "Ann "), ("R1", "Ann "), ("R2", "Bo")], RAW_SCHEMAS["roll_list"])
    day = dt.date(2024, 1, 13)  # a Saturday
    slotted = spark.createDataFrame(
        [("R1", day, 1), ("R1", day, 1), ("X9", day, 3)], "student_id string, session_date date, slot int"
    )
    sheet = att.daily_sheet(roster, slotted, day, day)
    assert rows(sheet) == [(day, "R1", 1, 0, 0), (day, "R2", 0, 0, 0), (day, "X9", 0, 0, 1)]
    timetable = spark.createDataFrame([("Monday", "C1", "C2", "C3")], RAW_SCHEMAS["timetable"])
    schedule = att.scheduled_classes(timetable, att.class_dates(spark, day, day))
    assert schedule.count() == 0


def test_register_merge_replaces_keys_and_keeps_other_rows(spark):
    cols = "course_id string, student_id string, session_date date, slot int, present int"
    d1, d2 = dt.date(2024, 1, 8), dt.date(2024, 1, 9)
    existing = spark.createDataFrame([("C", "R1", d1, 1, 0), ("C", "R1", d2, 1, 1)], cols)
    updates = spark.createDataFrame([("C", "R1", d1, 1, 1)], cols)
    merged = att.merge_register(existing, updates)
    assert rows(merged) == [("C", "R1", d1, 1, 1), ("C", "R1", d2, 1, 1)]
    assert rows(att.merge_register(merged, updates)) == rows(merged)


def _vec(i, scale=1.0):
    return [0.0] * i + [scale] + [0.0] * (127 - i)


@pytest.mark.parametrize("partitions", [1, 5])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, partitions):
    from rollcall.sources.tables import read_table

    exam = read_table(spark, odd_dir, "exam_results").repartition(partitions)
    results = reports.student_semester_results(prepare.marks_fact(exam), exam)
    base = read_table(spark, odd_dir, "exam_results")
    expected = reports.student_semester_results(prepare.marks_fact(base), base)
    assert rows(reports.semester_toppers(results)) == rows(reports.semester_toppers(expected))


def test_one_paper_summary_and_unknown_paper(spark):
    long = spark.createDataFrame(
        [("s1", "P", 68, 91), ("s2", "P", 69, 91), ("s3", "Q", 1, 10)],
        "student_id string, paper_id string, attended int, total_classes int",
    )
    totals = spark.createDataFrame([("P", 91, "A"), ("Q", 10, "B")], RAW_SCHEMAS["paper_totals"])
    assert rows(reports.attendance_shortfall_summary(long, totals, paper_id="P")) == [("P", 1, 2)]
    assert rows(reports.attendance_shortfall_summary(long, totals, paper_id="Z")) == []
    assert rows(reports.attendance_shortfall(long, paper_id="Z")) == []


def test_overlapping_slots_are_rejected():
    from rollcall.functions.slots import check_slots

    with pytest.raises(ValueError):
        check_slots(((1, "08:00:00", "10:00:00"), (2, "09:59:59", "11:00:00")))
    assert check_slots(((2, "10:20:00", "12:20:00"), (1, "08:00:00", "10:00:00")))[0][0] == 1


def test_all_pairs_at_any_distance_is_refused():
    from rollcall.operators.facematch import pair_batches

    with pytest.raises(ValueError):
        pair_batches(None, None, "student_id", True, False)


def test_slots_follow_the_clock_on_the_day_a_time_zone_changes(spark):
    clock = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("SELECT explode(array(timestamp_ntz'2024-03-31 08:30:00', timestamp_ntz'2024-03-31 10:10:00', timestamp_ntz'2024-03-31 10:30:00')) AS ts")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Beirut")
        got = [row[0] for row in times.select(slot_of("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", clock)
    assert got == [1, None, 2]


def test_a_case_stored_twice_is_one_case(spark):
    cases = spark.createDataFrame(
        [("S1", dt.date(2024, 1, 1)), ("S1", dt.date(2024, 1, 1)), ("S2", dt.date(2024, 1, 1)), ("S2", dt.date(2024, 2, 1))],
        "student_id string, ssd date",
    )
    got = rows(reports.repeat_disciplinary_students(cases))
    assert got == [("S2", 2, dt.date(2024, 1, 1), dt.date(2024, 2, 1))]


def test_only_wanted_sightings_are_matched(spark, small_dir):
    from rollcall.plans import attendance

    day = dt.date(2024, 3, 4)
    plan = attendance.slotted(spark, small_dir, day, day)._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PushedFilters" in line and "confirmed" in line]
    assert filters and all("GreaterThanOrEqual(ts" in line or "ts" in line.split("PushedFilters")[1] for line in filters)
