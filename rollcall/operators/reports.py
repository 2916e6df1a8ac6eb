"""Records reports: gate passes, admissions, results, staff and attendance.

Every report takes DataFrames and returns a lazy DataFrame; the caller runs
the single action. Totals that a share needs stay in the plan as scalar
subqueries, top-1-per-group is a hash aggregate of the best value joined
back to the rows (so no group is ever gathered in one task), and top-k is a
sort with a limit, which Spark plans as a per-partition top-k.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import ratio_half_up, share_of_total

# Reason text the reports single out, and the status counted as approved.
APPROVED = "Approved"
MEDICAL_EMERGENCY = "Medical Emergency"
# Substances looked for, in any letter case, in disciplinary case reasons.
SUBSTANCE_KEYWORDS = ("alcohol", "cigarette")
# Results are a percentage over this many papers per semester, taken or not.
PAPERS_PER_SEMESTER = 7
# Attendance below this percentage is a shortfall.
ATTENDANCE_THRESHOLD = 75


def _count() -> F.Column:
    return F.count(F.lit(1))


def top_one(df: DataFrame, group: Sequence[str], value: str, tie: str, out_id: str, out_value: str) -> DataFrame:
    """Per group, the row with the largest ``value``; ties go to the smallest ``tie``.

    Hash aggregation only: the best value per group is a numeric ``max``
    (a partial aggregate), the groups' maxima are joined back to the rows
    (one row per group; the planner broadcasts it when its measured size is
    small), and only rows tied at the maximum reach the final ``min`` of the
    tie column. No step sorts all rows.
    """
    best = df.groupBy(*group).agg(F.max(value).alias("_best")).select(
        *[F.col(g).alias(f"_g_{g}") for g in group], "_best"
    )
    # NULL is a group of its own, so the group columns match null-safely.
    same = [df[g].eqNullSafe(best[f"_g_{g}"]) for g in group]
    at_best = df.join(best, [*same, df[value] == best["_best"]])
    return at_best.groupBy(*group).agg(F.min(tie).alias(out_id), F.max(value).alias(out_value))


# --- gate passes -----------------------------------------------------------


def approved_reason_share(passes: DataFrame, status: str = APPROVED) -> DataFrame:
    """Each reason's share of approved passes, to 3 decimals: (reason, probability).

    This is P(reason | approved), the share of approvals, not the chance that
    a request with the reason is approved (see ``pass_approval_rate_by_reason``).
    Reasons compare exactly; NULL is a reason of its own.
    """
    counts = (
        passes.where(F.col("approval_status") == status)
        .groupBy("reason")
        .agg(_count().alias("n"))
    )
    return share_of_total(counts, "n", "probability", 3).select("reason", "probability")


def best_pass_reason(passes: DataFrame, status: str = APPROVED) -> DataFrame:
    """The reason with the largest rounded share of approvals; ties to the smallest reason, NULL last."""
    return (
        approved_reason_share(passes, status)
        .orderBy(F.desc("probability"), F.asc_nulls_last("reason"))
        .limit(1)
    )


def pass_outcome_probability(passes: DataFrame, reason: str = MEDICAL_EMERGENCY) -> DataFrame:
    """For requests of exactly ``reason``, each approval status's share, to 2 decimals."""
    counts = (
        passes.where(F.col("reason") == reason)
        .groupBy("approval_status")
        .agg(_count().alias("n"))
    )
    return share_of_total(counts, "n", "probability", 2).select("approval_status", "probability")


def pass_reason_distribution(passes: DataFrame) -> DataFrame:
    """Requests per reason over all statuses: (reason, n_requests, pct).

    ``n_requests`` counts rows with a student id, repeats included; ``pct`` is
    its percentage of all counted requests, to 1 decimal.
    """
    counts = passes.groupBy("reason").agg(F.count("student_id").alias("n_requests"))
    return share_of_total(counts, "n_requests", "pct", 1, factor=100).select("reason", "n_requests", "pct")


def pass_approval_rate_by_reason(passes: DataFrame, status: str = APPROVED) -> DataFrame:
    """Chance that a request with each reason is approved, to 3 decimals."""
    return (
        passes.groupBy("reason")
        .agg(
            _count().alias("n_requests"),
            F.count_if(F.coalesce(F.col("approval_status") == status, F.lit(False))).alias("n_approved"),
        )
        .withColumn("approval_rate", ratio_half_up("n_approved", "n_requests", 3))
    )


def suspended_pass_requests(passes: DataFrame, cases: DataFrame) -> DataFrame:
    """Gate-pass requests whose start date falls inside a suspension of the same student.

    An equi-join on the student id with the date range as a join condition;
    an open suspension (NULL end) has no upper bound. Suspensions are few per
    student, so the pairs checked grow linearly with the passes, and adaptive
    execution splits a skewed student partition.
    """
    p = passes.where(F.col("student_id").isNotNull() & F.col("paf_date").isNotNull()).select(
        "student_id", "paf_date", "reason", "approval_status"
    )
    c = cases.where(F.col("student_id").isNotNull() & F.col("ssd").isNotNull()).select(
        F.col("student_id").alias("case_student"), "ssd", "sed"
    )
    cond = (
        (p.student_id == c.case_student)
        & (p.paf_date >= c.ssd)
        & (c.sed.isNull() | (p.paf_date <= c.sed))
    )
    return p.join(c, cond).select("student_id", "paf_date", "reason", "approval_status", "ssd", "sed")


# --- admissions --------------------------------------------------------------


def student_departments(admissions: DataFrame) -> DataFrame:
    """Distinct (student_id, department_admission) pairs of collapsed admissions."""
    return admissions.select("student_id", "department_admission").distinct()


def substance_incidents_by_department(
    cases: DataFrame, admissions: DataFrame, keywords: Sequence[str] = SUBSTANCE_KEYWORDS
) -> DataFrame:
    """Alcohol and cigarette incidents per admitted department: (department_id, n_incidents).

    Keywords match in any letter case; each incident counts once per
    department of its student, and incidents of students without an
    admission count nowhere.
    """
    reason = F.lower(F.col("reason"))
    hit = None
    for k in keywords:
        cond = reason.contains(k.lower())
        hit = cond if hit is None else hit | cond
    incidents = cases.where(hit).select("student_id")
    return (
        incidents.join(student_departments(admissions), "student_id")
        .groupBy(F.col("department_admission").alias("department_id"))
        .agg(_count().alias("n_incidents"))
    )


def _top_departments(counts: DataFrame, departments: DataFrame, k: int) -> DataFrame:
    named = counts.join(departments.select("department_id", "department_name"), "department_id")
    return (
        named.orderBy(F.desc("n_students"), F.asc("department_id"))
        .limit(k)
        .select("department_id", "department_name", "n_students")
    )


def most_wanted_departments(
    admissions: DataFrame, departments: DataFrame, k: int = 5, split_choices: bool = False
) -> DataFrame:
    """The ``k`` departments chosen by most admissions: (department_id, department_name, n_students).

    By default the whole comma-joined choice list is matched against the
    department ids, so an admission listing several choices matches none.
    With ``split_choices`` every distinct listed choice counts once.
    Ties go to the smaller department id.
    """
    if split_choices:
        choice = F.explode(F.array_distinct(F.split("department_choices", ",")))
        rows = admissions.where(F.col("department_choices").isNotNull()).select(choice.alias("department_id"))
    else:
        rows = admissions.select(F.col("department_choices").alias("department_id"))
    counts = rows.groupBy("department_id").agg(_count().alias("n_students"))
    return _top_departments(counts, departments, k)


def smallest_departments(admissions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` departments with the fewest admissions; ties to the smaller id. Empty ones never appear."""
    return (
        admissions.where(F.col("department_admission").isNotNull())
        .groupBy(F.col("department_admission").alias("department_id"))
        .agg(_count().alias("n_students"))
        .orderBy("n_students", "department_id")
        .limit(k)
    )


def admission_trend(admissions: DataFrame, department: str, grain: str = "year") -> DataFrame:
    """Admissions over time to departments whose id contains ``department``.

    ``grain="year"`` gives (year, n_students); ``grain="date"`` groups by the
    full admission date and labels each row with its year: (year, doa,
    n_students), which sums to the yearly rows.
    """
    rows = admissions.where(F.col("department_admission").contains(department))
    if grain == "year":
        return rows.groupBy(F.year("doa").alias("year")).agg(_count().alias("n_students"))
    if grain == "date":
        return rows.groupBy("doa").agg(_count().alias("n_students")).select(
            F.year("doa").alias("year"), "doa", "n_students"
        )
    raise ValueError(f"unknown grain {grain!r}")


def admission_choice_match(admissions: DataFrame) -> DataFrame:
    """Per admitted department, admissions whose own choice list names that department."""
    chosen = F.array_contains(F.split("department_choices", ","), F.col("department_admission"))
    return admissions.groupBy("department_admission").agg(
        _count().alias("n_admissions"),
        F.count_if(F.coalesce(chosen, F.lit(False))).alias("n_chosen"),
    )


# --- results -------------------------------------------------------------------


def paper_semesters(exam_results: DataFrame) -> DataFrame:
    """Distinct (paper_id, semester_name) pairs with both present: a paper may sit in several."""
    return (
        exam_results.where(F.col("paper_id").isNotNull() & F.col("semester_name").isNotNull())
        .select("paper_id", "semester_name")
        .distinct()
    )


def student_paper_totals(marks: DataFrame) -> DataFrame:
    """Sum of each student's distinct marks per paper (re-sits add), NULL papers dropped.

    ``marks`` may be the marks fact or the raw results: exact repeats add
    once either way, because the sum is over distinct marks. The marks are
    shuffled once, by student: both steps of the distinct sum and later sums
    per student find their rows in place. Aggregating per (student, paper)
    before joining to the paper semesters removes the re-sit rows that make
    one paper a hot key.
    """
    return (
        marks.where(F.col("paper_id").isNotNull())
        .select("student_id", "paper_id", "marks")
        .repartition("student_id")
        .groupBy("student_id", "paper_id")
        .agg(F.sum_distinct("marks").alias("paper_marks"))
    )


def student_semester_results(marks: DataFrame, exam_results: DataFrame, n_papers: int = PAPERS_PER_SEMESTER) -> DataFrame:
    """(student_id, semester_name, n_papers, total_marks, percentage) per student and semester.

    ``marks`` are the marks-fact rows (or the raw results), and every
    distinct re-sit mark adds to the total; the percentage is the total over
    ``n_papers`` papers whatever was taken, rounded half up to 2 decimals.
    """
    per_paper = student_paper_totals(marks)
    return (
        per_paper.join(paper_semesters(exam_results), "paper_id")
        .groupBy("student_id", "semester_name")
        .agg(_count().alias("n_papers"), F.sum("paper_marks").alias("total_marks"))
        .withColumn("percentage", ratio_half_up("total_marks", F.lit(n_papers), 2))
    )


def semester_toppers(results: DataFrame) -> DataFrame:
    """Per semester, the student with the highest rounded percentage; ties to the smallest id."""
    return top_one(results, ["semester_name"], "percentage", "student_id", "top_student_id", "top_percentage")


def department_semester_toppers(results: DataFrame, admissions: DataFrame) -> DataFrame:
    """Top student of each admitted department in each semester (a student competes in each of theirs)."""
    joined = results.join(student_departments(admissions), "student_id")
    return top_one(
        joined, ["department_admission", "semester_name"], "percentage", "student_id",
        "top_student_id", "top_percentage",
    )


def cohort_semester_averages(results: DataFrame, n_papers: int = PAPERS_PER_SEMESTER) -> DataFrame:
    """Mean unrounded percentage per admission cohort (id characters 4 to 7) and semester."""
    return (
        results.groupBy(F.substring("student_id", 4, 4).alias("cohort"), "semester_name")
        .agg(_count().alias("n_students"), F.sum("total_marks").alias("t"))
        .select(
            "cohort", "semester_name", "n_students",
            (F.col("t") / (F.col("n_students") * F.lit(n_papers))).alias("avg_percentage"),
        )
    )


def semester_percentage_quantiles(
    results: DataFrame, n_papers: int = PAPERS_PER_SEMESTER, accuracy: int = 100_000
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of unrounded percentages per semester.

    ``percentile_approx`` keeps a bounded sketch per semester and merges
    sketches across tasks, so no semester is ever gathered in one place.
    """
    value = F.col("total_marks") / F.lit(n_papers)
    q = F.percentile_approx(value, [0.1, 0.5, 0.9], accuracy)
    return results.groupBy("semester_name").agg(q.alias("q")).select(
        "semester_name", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def low_performers_by_department(
    marks: DataFrame,
    admissions: DataFrame,
    cohort: str = "SID2014",
    semester: str = "SEMI005",
    cutoff: float = 80,
    n_papers: int = PAPERS_PER_SEMESTER,
) -> DataFrame:
    """Per admitted department, cohort students at or below ``cutoff`` beside the cohort's size.

    Cohort and semester are substrings of the student and paper ids. The
    percentage is unrounded; students without marks count in the total but
    are never low; departments without a low performer are left out.
    """
    totals = (
        marks.where(F.col("student_id").contains(cohort) & F.col("paper_id").contains(semester))
        .groupBy("student_id")
        .agg(F.sum("marks").alias("total"))
    )
    cohort_rows = admissions.where(F.col("student_id").contains(cohort)).select("student_id", "department_admission")
    low = F.col("total") <= F.lit(cutoff) * F.lit(n_papers)
    return (
        cohort_rows.join(totals, "student_id", "left")
        .groupBy("department_admission")
        .agg(F.count_if(F.coalesce(low, F.lit(False))).alias("n_low"), _count().alias("total_students"))
        .where(F.col("n_low") > 0)
    )


def paper_resit_rates(marks: DataFrame) -> DataFrame:
    """Per paper, students with more than one distinct mark (re-sits) out of all students marked.

    Returns (paper_id, n_students, n_resit, resit_rate) with the rate
    rounded half up to 3 decimals. Marks are aggregated per (student, paper)
    first, so a paper with many re-sit rows costs one row per student.
    """
    per_student = (
        marks.where(F.col("paper_id").isNotNull())
        .groupBy("paper_id", "student_id")
        .agg(_count().alias("n_marks"))
    )
    return (
        per_student.groupBy("paper_id")
        .agg(_count().alias("n_students"), F.count_if(F.col("n_marks") > 1).alias("n_resit"))
        .withColumn("resit_rate", ratio_half_up("n_resit", "n_students", 3))
    )


def repeat_disciplinary_students(cases: DataFrame) -> DataFrame:
    """Students with more than one disciplinary case: (student_id, n_cases, first_start, last_start).

    A row stored twice is one case; the dates are the earliest and latest
    suspension starts.
    """
    return (
        cases.distinct().groupBy("student_id")
        .agg(_count().alias("n_cases"), F.min("ssd").alias("first_start"), F.max("ssd").alias("last_start"))
        .where(F.col("n_cases") > 1)
    )


# --- staff -----------------------------------------------------------------------


def senior_faculty(staff: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Earliest joiners of each department, all ties kept, with calendar years of service.

    ``staff`` is cleaned (dates and department keys). A NULL joining date
    counts as earliest. ``rank() == 1`` is planned as a window group limit,
    so each task forwards only its earliest rows per department.
    """
    as_of = as_of or dt.date.today()
    rows = staff.select("employee_id", "doj", "department_id").distinct()
    w = Window.partitionBy("department_id").orderBy(F.asc_nulls_first("doj"))
    return (
        rows.withColumn("r", F.rank().over(w))
        .where(F.col("r") == 1)
        .select(
            "department_id", "doj", "employee_id",
            (F.lit(as_of.year) - F.year("doj")).cast("int").alias("working_for"),
        )
    )


# --- departments -----------------------------------------------------------------


def department_scorecard(
    departments: DataFrame, admissions: DataFrame, staff: DataFrame, incidents: DataFrame
) -> DataFrame:
    """One line per department: admissions, distinct staff and substance incidents (0 when none)."""
    adm = admissions.groupBy(F.col("department_admission").alias("department_id")).agg(
        _count().alias("n_admissions")
    )
    stf = (
        staff.select("department_id", "employee_id").distinct()
        .where(F.col("employee_id").isNotNull())
        .groupBy("department_id")
        .agg(_count().alias("n_staff"))
    )
    inc = incidents.select("department_id", F.col("n_incidents").alias("n_substance_incidents"))
    out = departments.select("department_id", "department_name")
    for part in (adm, stf, inc):
        out = out.join(part, "department_id", "left")
    return out.fillna(0, ["n_admissions", "n_staff", "n_substance_incidents"])


# --- attendance counts -----------------------------------------------------------


def shortfall_percentage(attended: str = "attended", total: str = "total_classes") -> F.Column:
    """100 * attended / total rounded half up to 2 decimals; NULL when not measurable."""
    ok = F.col(attended).isNotNull() & (F.col(total) > 0)
    return F.when(ok, ratio_half_up(attended, total, 2, factor=100))


def attendance_shortfall(long: DataFrame, threshold: float = ATTENDANCE_THRESHOLD, paper_id: str | None = None) -> DataFrame:
    """Rows below ``threshold`` percent: (paper_id, student_id, attended, percentage, must_attend).

    The test uses the rounded percentage; ``must_attend`` is the classes
    still needed, ``ceil(threshold% * total) - attended``. NULL counts and
    papers without classes are never short. ``paper_id`` limits it to one paper.
    """
    rows = long if paper_id is None else long.where(F.col("paper_id") == paper_id)
    need = F.ceil(F.col("total_classes") * F.lit(threshold / 100.0)).cast("int")
    return (
        rows.withColumn("percentage", shortfall_percentage())
        .where(F.col("percentage") < threshold)
        .select(
            "paper_id", "student_id", "attended", "percentage",
            (need - F.col("attended")).cast("int").alias("must_attend"),
        )
    )


def _per_paper(long: DataFrame, paper_totals: DataFrame, aggs: list) -> DataFrame:
    per = long.groupBy("paper_id").agg(*aggs)
    return paper_totals.select("paper_id").distinct().join(per, "paper_id", "left")


def attendance_shortfall_summary(
    long: DataFrame, paper_totals: DataFrame, threshold: float = ATTENDANCE_THRESHOLD, paper_id: str | None = None
) -> DataFrame:
    """Per paper: rows short of ``threshold`` percent out of all rows, NULL counts included.

    ``paper_id`` limits it to one paper (no row for an unknown paper).
    """
    if paper_id is not None:
        long = long.where(F.col("paper_id") == paper_id)
        paper_totals = paper_totals.where(F.col("paper_id") == paper_id)
    short = F.count_if(F.coalesce(shortfall_percentage() < threshold, F.lit(False)))
    return _per_paper(long, paper_totals, [short.alias("n_short"), _count().alias("n_students")]).fillna(
        0, ["n_short", "n_students"]
    )


def average_attendance(long: DataFrame, paper_totals: DataFrame) -> DataFrame:
    """Mean classes attended per student and paper, unrounded: sum with NULL as 0 over student rows."""
    avg = F.try_divide(F.sum(F.coalesce("attended", F.lit(0))).cast("double"), F.count("student_id"))
    return _per_paper(long, paper_totals, [avg.alias("avg_attendance")])


def attendance_risk_by_department(
    long: DataFrame, admissions: DataFrame, threshold: float = ATTENDANCE_THRESHOLD
) -> DataFrame:
    """Attendance rows and shortfalls per admitted department and paper.

    Each row counts once in every department of its student; students with
    no admission fall in a NULL department.
    """
    short = F.count_if(F.coalesce(shortfall_percentage() < threshold, F.lit(False)))
    return (
        long.join(student_departments(admissions), "student_id", "left")
        .groupBy("department_admission", "paper_id")
        .agg(_count().alias("n_students"), short.alias("n_short"))
    )
