"""Records queries over a folder of raw input tables.

Each query function takes ``(spark, base_dir)``, reads the raw Parquet tables
it needs from ``base_dir`` and returns a lazy DataFrame with the report's
columns. Beside each one sits the DuckDB SQL that states the same result,
which the tests run over the same tables as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import papers, prepare, quality, reports
from rollcall.plans.sql_fragments import (
    ADMISSIONS_CTE,
    LONG_CTE,
    MARKS_CTE,
    PAPERS_CTE,
    RESULTS_CTE,
    SHORT_PCT_EXPR,
    STAFF_CTE,
    half_up_sql,
    iso_date_sql,
)
from rollcall.schemas import DATE_TEXT, MAX_LENGTHS, NOT_NULL
from rollcall.sources.tables import read_table

# Fixed report parameters.
TREND_DEPARTMENT = "IDEPT2856"
SERVICE_AS_OF = dt.date(2025, 1, 1)
LOW_COHORT, LOW_SEMESTER, LOW_CUTOFF = "SID2014", "SEMI005", 80


# --- shared inputs -------------------------------------------------------------


def admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission requests collapsed to one row per admission."""
    return prepare.collapse_admissions(read_table(spark, base_dir, "admission_requests"))


def marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exam results as the marks fact (exact repeats removed)."""
    return prepare.marks_fact(read_table(spark, base_dir, "exam_results"))


def long_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lettered attendance counts resolved to one row per student and paper."""
    return prepare.attendance_long(
        read_table(spark, base_dir, "attendance_counts"), read_table(spark, base_dir, "paper_totals")
    )


def semester_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student and semester: papers, total marks and percentage over seven papers."""
    exam = read_table(spark, base_dir, "exam_results")
    return reports.student_semester_results(exam, exam)


def staff_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff ids with department ids cut to nine characters."""
    staff = read_table(spark, base_dir, "staff")
    return prepare.clean_keys(staff.select("employee_id", "department_id"), {"department_id": prepare.DEPARTMENT_ID_WIDTH})


# --- cleaning and normalisation ------------------------------------------------


def clean_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff with birth and joining dates read as calendar dates."""
    return prepare.clean_dates(read_table(spark, base_dir, "staff"), ["dob", "doj"]).select(
        "employee_id", "dob", "doj", "department_id"
    )


CLEAN_DATES_SQL = f"""
SELECT employee_id, {iso_date_sql('dob')} AS dob, {iso_date_sql('doj')} AS doj, department_id FROM staff
"""


def clean_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff department ids cut to their fixed width of nine characters."""
    return staff_keys(spark, base_dir)


CLEAN_KEYS_SQL = "SELECT employee_id, substr(department_id, 1, 9) AS department_id FROM staff"


def strip_carriage_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission requests with every carriage return deleted from the admitted department."""
    return prepare.strip_carriage_returns(read_table(spark, base_dir, "admission_requests"), ["department_admission"])


STRIP_CARRIAGE_RETURNS_SQL = """
SELECT student_id, doa, dob, department_choice, replace(department_admission, chr(13), '') AS department_admission
FROM admission_requests
"""


def papers_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct papers with name and semester, exactly as stored."""
    return prepare.papers_dimension(read_table(spark, base_dir, "exam_results"))


PAPERS_DIMENSION_SQL = "SELECT DISTINCT paper_id, paper_name, semester_name FROM exam_results"


def marks_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks with exact repeats removed and conflicting re-sit marks kept."""
    return marks(spark, base_dir)


MARKS_FACT_SQL = "SELECT DISTINCT student_id, paper_id, marks FROM exam_results"


def admissions_collapse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per admission with its sorted, distinct department choices."""
    return admissions(spark, base_dir)


ADMISSIONS_COLLAPSE_SQL = f"WITH {ADMISSIONS_CTE} SELECT * FROM admissions"


def attendance_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """One attendance row per student and paper, from the lettered count columns."""
    return long_attendance(spark, base_dir)


ATTENDANCE_LONG_SQL = f"WITH {LONG_CTE} SELECT student_id, paper_id, attended, total_classes FROM long"


# --- integrity -------------------------------------------------------------------


def primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated or NULL values of the five declared primary keys."""
    exam = read_table(spark, base_dir, "exam_results")
    return quality.primary_key_violations(
        [
            ("papers", prepare.papers_dimension(exam), ["paper_id"]),
            ("marks", prepare.marks_fact(exam), ["student_id", "paper_id"]),
            ("admissions", admissions(spark, base_dir), ["student_id"]),
            ("departments", read_table(spark, base_dir, "departments"), ["department_id"]),
            ("staff", staff_keys(spark, base_dir), ["employee_id", "department_id"]),
        ]
    )


def _pk_sql(name: str, source: str, keys: list[str]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    arr = ", ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    cols = ", ".join(keys)
    return (
        f"SELECT '{name}' AS table_name, [{arr}] AS key_values, count(*) AS n_rows FROM {source} "
        f"GROUP BY {cols} HAVING count(*) > 1 OR bool_or({any_null})"
    )


PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {ADMISSIONS_CTE}, {MARKS_CTE}, {PAPERS_CTE},
staff_keys AS (SELECT employee_id, substr(department_id, 1, 9) AS department_id FROM staff)
{_pk_sql('papers', 'papers', ['paper_id'])}
UNION ALL {_pk_sql('marks', 'marks', ['student_id', 'paper_id'])}
UNION ALL {_pk_sql('admissions', 'admissions', ['student_id'])}
UNION ALL {_pk_sql('departments', 'departments', ['department_id'])}
UNION ALL {_pk_sql('staff', 'staff_keys', ['employee_id', 'department_id'])}
"""


def foreign_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """References from marks, staff and admissions to papers or departments that do not exist."""
    exam = read_table(spark, base_dir, "exam_results")
    departments = read_table(spark, base_dir, "departments")
    return quality.foreign_key_violations(
        [
            ("marks.paper_id", prepare.marks_fact(exam), "paper_id", prepare.papers_dimension(exam), "paper_id"),
            ("staff.department_id", staff_keys(spark, base_dir), "department_id", departments, "department_id"),
            (
                "admissions.department_admission", admissions(spark, base_dir), "department_admission",
                departments, "department_id",
            ),
        ]
    )


def _fk_sql(name: str, child: str, ccol: str, parent: str, pcol: str) -> str:
    return (
        f"SELECT '{name}' AS reference, {ccol} AS child_value, count(*) AS n_rows FROM {child} "
        f"WHERE {ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
        f"GROUP BY {ccol}"
    )


FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH {ADMISSIONS_CTE}, {MARKS_CTE}, {PAPERS_CTE},
staff_keys AS (SELECT employee_id, substr(department_id, 1, 9) AS department_id FROM staff)
{_fk_sql('marks.paper_id', 'marks', 'paper_id', 'papers', 'paper_id')}
UNION ALL {_fk_sql('staff.department_id', 'staff_keys', 'department_id', 'departments', 'department_id')}
UNION ALL {_fk_sql('admissions.department_admission', 'admissions', 'department_admission', 'departments', 'department_id')}
"""


def column_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of raw values breaking NOT NULL, length and date rules, one row per rule."""
    specs = []
    for name in ("staff", "departments", "exam_results", "admission_requests"):
        rules = {
            "not_null": NOT_NULL.get(name, ()),
            "max_lengths": MAX_LENGTHS.get(name, {}),
            "date_text": DATE_TEXT.get(name, ()),
        }
        specs.append((name, read_table(spark, base_dir, name), rules))
    return quality.column_rule_violations(specs)


def _rules_sql() -> str:
    parts = []
    for name in ("staff", "departments", "exam_results", "admission_requests"):
        for c in NOT_NULL.get(name, ()):
            parts.append(f"SELECT '{name}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {name}")
        for c, n in MAX_LENGTHS.get(name, {}).items():
            parts.append(f"SELECT '{name}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) FROM {name}")
        for c in DATE_TEXT.get(name, ()):
            parts.append(
                f"SELECT '{name}', '{c}', 'date', count(*) FILTER (WHERE {c} IS NOT NULL AND {iso_date_sql(c)} IS NULL) FROM {name}"
            )
    body = "\nUNION ALL ".join(parts)
    return f"SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, col3 AS n_rows FROM ({body}) t(col0, col1, col2, col3)"


COLUMN_RULE_VIOLATIONS_SQL = _rules_sql()


# --- gate passes ---------------------------------------------------------------


def approved_reason_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reason's share of approved gate passes, to three decimals."""
    return reports.approved_reason_share(read_table(spark, base_dir, "gate_passes"))


APPROVED_REASON_SHARE_SQL = f"""
WITH c AS (SELECT reason, count(*) AS n FROM gate_passes WHERE approval_status = 'Approved' GROUP BY reason)
SELECT reason, {half_up_sql('n', '(SELECT sum(n) FROM c)', 3)} AS probability FROM c
"""


def best_pass_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reason with the largest share of approved gate passes."""
    return reports.best_pass_reason(read_table(spark, base_dir, "gate_passes"))


BEST_PASS_REASON_SQL = f"""
SELECT * FROM ({APPROVED_REASON_SHARE_SQL}) s ORDER BY probability DESC, reason ASC NULLS LAST LIMIT 1
"""


def medical_pass_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval-status shares of Medical Emergency pass requests, to two decimals."""
    return reports.pass_outcome_probability(read_table(spark, base_dir, "gate_passes"))


MEDICAL_PASS_OUTCOMES_SQL = f"""
WITH c AS (SELECT approval_status, count(*) AS n FROM gate_passes WHERE reason = 'Medical Emergency' GROUP BY approval_status)
SELECT approval_status, {half_up_sql('n', '(SELECT sum(n) FROM c)', 2)} AS probability FROM c
"""


def pass_reason_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per reason with each reason's percentage of all requests."""
    return reports.pass_reason_distribution(read_table(spark, base_dir, "gate_passes"))


PASS_REASON_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT reason, count(student_id) AS n_requests FROM gate_passes GROUP BY reason)
SELECT reason, n_requests, {half_up_sql('n_requests', '(SELECT sum(n_requests) FROM c)', 1, 100)} AS pct FROM c
"""


def pass_approval_rate_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that a request with each reason is approved."""
    return reports.pass_approval_rate_by_reason(read_table(spark, base_dir, "gate_passes"))


PASS_APPROVAL_RATE_BY_REASON_SQL = f"""
WITH c AS (
    SELECT reason, count(*) AS n_requests, count(*) FILTER (WHERE approval_status = 'Approved') AS n_approved
    FROM gate_passes GROUP BY reason
)
SELECT reason, n_requests, n_approved, {half_up_sql('n_approved', 'n_requests', 3)} AS approval_rate FROM c
"""


def suspended_pass_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass requests starting inside a suspension of the same student."""
    return reports.suspended_pass_requests(
        read_table(spark, base_dir, "gate_passes"), read_table(spark, base_dir, "disciplinary_cases")
    )


SUSPENDED_PASS_REQUESTS_SQL = """
SELECT p.student_id, p.paf_date, p.reason, p.approval_status, c.ssd, c.sed
FROM gate_passes p JOIN disciplinary_cases c
  ON p.student_id = c.student_id AND p.paf_date >= c.ssd AND (c.sed IS NULL OR p.paf_date <= c.sed)
"""


# --- admissions --------------------------------------------------------------


def substance_incidents_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alcohol and cigarette incidents per admitted department."""
    return reports.substance_incidents_by_department(
        read_table(spark, base_dir, "disciplinary_cases"), admissions(spark, base_dir)
    )


SUBSTANCE_INCIDENTS_BY_DEPARTMENT_SQL = f"""
WITH {ADMISSIONS_CTE},
sd AS (SELECT DISTINCT student_id, department_admission FROM admissions),
inc AS (SELECT student_id FROM disciplinary_cases
        WHERE lower(reason) LIKE '%alcohol%' OR lower(reason) LIKE '%cigarette%')
SELECT sd.department_admission AS department_id, count(*) AS n_incidents
FROM inc JOIN sd ON inc.student_id = sd.student_id GROUP BY sd.department_admission
"""


def most_wanted_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five departments whose id equals most admissions' whole choice list."""
    return reports.most_wanted_departments(admissions(spark, base_dir), read_table(spark, base_dir, "departments"))


MOST_WANTED_DEPARTMENTS_SQL = f"""
WITH {ADMISSIONS_CTE},
c AS (SELECT department_choices AS department_id, count(*) AS n_students FROM admissions GROUP BY 1)
SELECT c.department_id, d.department_name, c.n_students FROM c JOIN departments d USING (department_id)
ORDER BY n_students DESC, department_id LIMIT 5
"""


def most_wanted_departments_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five departments listed among the choices of most admissions."""
    return reports.most_wanted_departments(
        admissions(spark, base_dir), read_table(spark, base_dir, "departments"), split_choices=True
    )


MOST_WANTED_DEPARTMENTS_SPLIT_SQL = f"""
WITH {ADMISSIONS_CTE},
ex AS (SELECT DISTINCT student_id, doa, dob, department_admission, unnest(string_split(department_choices, ',')) AS department_id
       FROM admissions WHERE department_choices IS NOT NULL),
c AS (SELECT department_id, count(*) AS n_students FROM ex GROUP BY 1)
SELECT c.department_id, d.department_name, c.n_students FROM c JOIN departments d USING (department_id)
ORDER BY n_students DESC, department_id LIMIT 5
"""


def smallest_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five departments with the fewest admissions."""
    return reports.smallest_departments(admissions(spark, base_dir))


SMALLEST_DEPARTMENTS_SQL = f"""
WITH {ADMISSIONS_CTE}
SELECT department_admission AS department_id, count(*) AS n_students FROM admissions
WHERE department_admission IS NOT NULL GROUP BY 1 ORDER BY n_students, department_id LIMIT 5
"""


def admission_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly admissions to the trend department."""
    return reports.admission_trend(admissions(spark, base_dir), TREND_DEPARTMENT)


ADMISSION_TREND_SQL = f"""
WITH {ADMISSIONS_CTE}
SELECT CAST(year(doa) AS INTEGER) AS year, count(*) AS n_students FROM admissions
WHERE contains(department_admission, '{TREND_DEPARTMENT}') GROUP BY 1
"""


def admission_trend_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions to the trend department per admission date, labelled by year."""
    return reports.admission_trend(admissions(spark, base_dir), TREND_DEPARTMENT, grain="date")


ADMISSION_TREND_BY_DATE_SQL = f"""
WITH {ADMISSIONS_CTE}
SELECT CAST(year(doa) AS INTEGER) AS year, doa, count(*) AS n_students FROM admissions
WHERE contains(department_admission, '{TREND_DEPARTMENT}') GROUP BY doa
"""


def admission_choice_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per admitted department, admissions that had listed it among their choices."""
    return reports.admission_choice_match(admissions(spark, base_dir))


ADMISSION_CHOICE_MATCH_SQL = f"""
WITH {ADMISSIONS_CTE}
SELECT department_admission, count(*) AS n_admissions,
       count(*) FILTER (WHERE list_contains(string_split(department_choices, ','), department_admission)) AS n_chosen
FROM admissions GROUP BY department_admission
"""


def department_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions, staff headcount and substance incidents per department."""
    adm = admissions(spark, base_dir)
    incidents = reports.substance_incidents_by_department(read_table(spark, base_dir, "disciplinary_cases"), adm)
    return reports.department_scorecard(
        read_table(spark, base_dir, "departments"), adm, staff_keys(spark, base_dir), incidents
    )


DEPARTMENT_SCORECARD_SQL = f"""
WITH {ADMISSIONS_CTE},
sd AS (SELECT DISTINCT student_id, department_admission FROM admissions),
incidents AS (
    SELECT sd.department_admission AS department_id, count(*) AS n
    FROM disciplinary_cases c JOIN sd ON c.student_id = sd.student_id
    WHERE lower(c.reason) LIKE '%alcohol%' OR lower(c.reason) LIKE '%cigarette%'
    GROUP BY 1
),
adm AS (SELECT department_admission AS department_id, count(*) AS n FROM admissions GROUP BY 1),
stf AS (SELECT department_id, count(DISTINCT employee_id) AS n
        FROM (SELECT employee_id, substr(department_id, 1, 9) AS department_id FROM staff) s GROUP BY 1)
SELECT d.department_id, d.department_name, coalesce(adm.n, 0) AS n_admissions,
       coalesce(stf.n, 0) AS n_staff, coalesce(incidents.n, 0) AS n_substance_incidents
FROM departments d
LEFT JOIN adm ON adm.department_id = d.department_id
LEFT JOIN stf ON stf.department_id = d.department_id
LEFT JOIN incidents ON incidents.department_id = d.department_id
"""


# --- results ---------------------------------------------------------------------


def student_semester_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's papers, total marks and percentage per semester."""
    return semester_results(spark, base_dir).select(
        "student_id", "semester_name", "n_papers", "total_marks", "percentage"
    )


STUDENT_SEMESTER_RESULTS_SQL = f"WITH {MARKS_CTE}, {RESULTS_CTE} SELECT * FROM results"


def semester_toppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top student of each semester across cohorts."""
    return reports.semester_toppers(semester_results(spark, base_dir))


SEMESTER_TOPPERS_SQL = f"""
WITH {MARKS_CTE}, {RESULTS_CTE}
SELECT semester_name, arg_min(student_id, (-percentage, student_id)) AS top_student_id, max(percentage) AS top_percentage
FROM results GROUP BY semester_name
"""


def department_semester_toppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top student of each admitted department in each semester."""
    return reports.department_semester_toppers(semester_results(spark, base_dir), admissions(spark, base_dir))


DEPARTMENT_SEMESTER_TOPPERS_SQL = f"""
WITH {MARKS_CTE}, {RESULTS_CTE}, {ADMISSIONS_CTE},
sd AS (SELECT DISTINCT student_id, department_admission FROM admissions)
SELECT sd.department_admission, r.semester_name,
       arg_min(r.student_id, (-r.percentage, r.student_id)) AS top_student_id, max(r.percentage) AS top_percentage
FROM results r JOIN sd ON r.student_id = sd.student_id GROUP BY 1, 2
"""


def cohort_semester_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean unrounded percentage per admission cohort and semester."""
    return reports.cohort_semester_averages(semester_results(spark, base_dir))


COHORT_SEMESTER_AVERAGES_SQL = f"""
WITH {MARKS_CTE}, {RESULTS_CTE}
SELECT substr(student_id, 4, 4) AS cohort, semester_name, count(*) AS n_students,
       sum(total_marks) / (7.0 * count(*)) AS avg_percentage
FROM results GROUP BY 1, 2
"""


def semester_percentage_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of percentages per semester."""
    return reports.semester_percentage_quantiles(semester_results(spark, base_dir))


# The exact lower quantiles the approximation is held to.
SEMESTER_PERCENTAGE_QUANTILES_SQL = f"""
WITH {MARKS_CTE}, {RESULTS_CTE}
SELECT semester_name,
       quantile_disc(total_marks / 7.0, 0.1) AS p10,
       quantile_disc(total_marks / 7.0, 0.5) AS p50,
       quantile_disc(total_marks / 7.0, 0.9) AS p90
FROM results GROUP BY semester_name
"""


def low_performers_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low performers of the 2014 cohort in semester five per admitted department."""
    return reports.low_performers_by_department(
        marks(spark, base_dir), admissions(spark, base_dir), LOW_COHORT, LOW_SEMESTER, LOW_CUTOFF
    )


LOW_PERFORMERS_BY_DEPARTMENT_SQL = f"""
WITH {MARKS_CTE}, {ADMISSIONS_CTE},
tot AS (SELECT student_id, sum(marks) AS total FROM marks
        WHERE contains(student_id, '{LOW_COHORT}') AND contains(paper_id, '{LOW_SEMESTER}') GROUP BY 1),
coh AS (SELECT student_id, department_admission FROM admissions WHERE contains(student_id, '{LOW_COHORT}'))
SELECT coh.department_admission, count(*) FILTER (WHERE tot.total / 7.0 <= {LOW_CUTOFF}) AS n_low,
       count(*) AS total_students
FROM coh LEFT JOIN tot ON coh.student_id = tot.student_id
GROUP BY 1 HAVING count(*) FILTER (WHERE tot.total / 7.0 <= {LOW_CUTOFF}) > 0
"""


# --- staff -------------------------------------------------------------------------


def senior_faculty(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest joiners of each department, ties kept, with years of service."""
    return reports.senior_faculty(prepare.clean_staff(read_table(spark, base_dir, "staff")), SERVICE_AS_OF)


SENIOR_FACULTY_SQL = f"""
WITH {STAFF_CTE},
s AS (SELECT DISTINCT employee_id, doj, department_id FROM staff_clean),
r AS (SELECT *, rank() OVER (PARTITION BY department_id ORDER BY doj ASC NULLS FIRST) AS rk FROM s)
SELECT department_id, doj, employee_id, CAST({SERVICE_AS_OF.year} - year(doj) AS INTEGER) AS working_for
FROM r WHERE rk = 1
"""


# --- attendance counts -------------------------------------------------------------


def attendance_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students below 75 percent attendance per paper and the classes they still need."""
    return reports.attendance_shortfall(long_attendance(spark, base_dir))


ATTENDANCE_SHORTFALL_SQL = f"""
WITH {LONG_CTE},
p AS (SELECT *, {SHORT_PCT_EXPR} AS percentage FROM long)
SELECT paper_id, student_id, attended, percentage,
       CAST(ceil(0.75 * total_classes) - attended AS INTEGER) AS must_attend
FROM p WHERE percentage < 75
"""


def attendance_shortfall_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paper, attendance rows short of 75 percent out of all rows."""
    return reports.attendance_shortfall_summary(long_attendance(spark, base_dir), read_table(spark, base_dir, "paper_totals"))


ATTENDANCE_SHORTFALL_SUMMARY_SQL = f"""
WITH {LONG_CTE},
p AS (SELECT paper_id, {SHORT_PCT_EXPR} AS percentage FROM long)
SELECT t.paper_id, count(p.paper_id) FILTER (WHERE p.percentage < 75) AS n_short, count(p.paper_id) AS n_students
FROM (SELECT DISTINCT paper_id FROM paper_totals) t LEFT JOIN p ON p.paper_id = t.paper_id
GROUP BY t.paper_id
"""


def average_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean classes attended per student and paper."""
    return reports.average_attendance(long_attendance(spark, base_dir), read_table(spark, base_dir, "paper_totals"))


AVERAGE_ATTENDANCE_SQL = f"""
WITH {LONG_CTE}
SELECT t.paper_id, sum(coalesce(l.attended, 0)) / count(l.student_id) AS avg_attendance
FROM (SELECT DISTINCT paper_id FROM paper_totals) t LEFT JOIN long l ON l.paper_id = t.paper_id
GROUP BY t.paper_id
"""


def attendance_risk_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance rows and shortfalls per admitted department and paper."""
    return reports.attendance_risk_by_department(long_attendance(spark, base_dir), admissions(spark, base_dir))


ATTENDANCE_RISK_BY_DEPARTMENT_SQL = f"""
WITH {LONG_CTE}, {ADMISSIONS_CTE},
sd AS (SELECT DISTINCT student_id, department_admission FROM admissions),
p AS (SELECT l.*, sd.department_admission, {SHORT_PCT_EXPR} AS percentage
      FROM long l LEFT JOIN sd ON l.student_id = sd.student_id)
SELECT department_admission, paper_id, count(*) AS n_students, count(*) FILTER (WHERE percentage < 75) AS n_short
FROM p GROUP BY 1, 2
"""


def paper_resit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paper, the share of marked students with more than one distinct mark."""
    return reports.paper_resit_rates(marks(spark, base_dir))


PAPER_RESIT_RATES_SQL = f"""
WITH {MARKS_CTE},
ps AS (SELECT paper_id, student_id, count(*) AS n FROM marks WHERE paper_id IS NOT NULL GROUP BY 1, 2),
pp AS (SELECT paper_id, count(*) AS n_students, count(*) FILTER (WHERE n > 1) AS n_resit FROM ps GROUP BY 1)
SELECT paper_id, n_students, n_resit, {half_up_sql('n_resit', 'n_students', 3)} AS resit_rate FROM pp
"""


def fair_paper_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each paper's mean mark as if all students had sat it, beside the plain mean."""
    return papers.fair_means(marks(spark, base_dir))


def repeat_disciplinary_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students with more than one disciplinary case."""
    return reports.repeat_disciplinary_students(read_table(spark, base_dir, "disciplinary_cases"))


REPEAT_DISCIPLINARY_STUDENTS_SQL = """
SELECT student_id, count(*) AS n_cases, min(ssd) AS first_start, max(ssd) AS last_start
FROM (SELECT DISTINCT * FROM disciplinary_cases) GROUP BY student_id HAVING count(*) > 1
"""
