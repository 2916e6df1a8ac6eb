"""Shared pieces of the DuckDB reference SQL that the records tests compare against.

Each reference query reads the input tables registered as views under their
own names. These fragments restate the cleaning rules once.
"""

from __future__ import annotations


def iso_date_sql(x: str) -> str:
    """DuckDB form of ``iso_date``: first 10 characters as a strict yyyy-mm-dd date."""
    head = f"substr({x}, 1, 10)"
    return f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({head} AS DATE) END)"


def half_up_sql(num: str, den: str, scale: int, factor: int = 1) -> str:
    """Exact half-up rounding of ``factor*num/den`` for non-negative integers, in integer arithmetic."""
    unit = 10**scale
    return (
        f"(CASE WHEN ({den}) > 0 THEN ((2 * {factor * unit} * CAST({num} AS HUGEINT) + ({den})) "
        f"// (2 * CAST({den} AS HUGEINT))) / {unit}.0 END)"
    )


ADMISSIONS_CTE = f"""
admissions AS (
    SELECT student_id, doa, dob, department_admission,
           string_agg(DISTINCT department_choice, ',' ORDER BY department_choice) AS department_choices
    FROM (
        SELECT student_id, {iso_date_sql('doa')} AS doa, {iso_date_sql('dob')} AS dob,
               department_choice, substr(department_admission, 1, 9) AS department_admission
        FROM admission_requests
    ) r
    GROUP BY student_id, doa, dob, department_admission
)"""

MARKS_CTE = """
marks AS (SELECT DISTINCT student_id, paper_id, marks FROM exam_results)"""

PAPERS_CTE = """
papers AS (SELECT DISTINCT paper_id, paper_name, semester_name FROM exam_results)"""

STAFF_CTE = f"""
staff_clean AS (
    SELECT employee_id, {iso_date_sql('dob')} AS dob, {iso_date_sql('doj')} AS doj,
           substr(department_id, 1, 9) AS department_id
    FROM staff
)"""

LONG_CTE = """
long AS (
    SELECT c.student_id, t.paper_id,
           CASE substr(t.class_id, 1, 1)
               WHEN 'A' THEN c.A WHEN 'B' THEN c.B WHEN 'C' THEN c.C WHEN 'D' THEN c.D
               WHEN 'E' THEN c.E WHEN 'F' THEN c.F WHEN 'G' THEN c.G END AS attended,
           t.total_classes
    FROM attendance_counts c
    JOIN paper_totals t ON substr(t.class_id, 1, 1) IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
)"""

RESULTS_CTE = f"""
paper_sem AS (
    SELECT DISTINCT paper_id, semester_name FROM exam_results
    WHERE paper_id IS NOT NULL AND semester_name IS NOT NULL
),
results AS (
    SELECT m.student_id, s.semester_name, count(DISTINCT m.paper_id) AS n_papers,
           sum(m.marks) AS total_marks,
           {half_up_sql('sum(m.marks)', '7', 2)} AS percentage
    FROM marks m JOIN paper_sem s ON m.paper_id = s.paper_id
    GROUP BY m.student_id, s.semester_name
)"""

SHORT_PCT_EXPR = (
    f"(CASE WHEN attended IS NOT NULL AND total_classes > 0 "
    f"THEN {half_up_sql('attended', 'total_classes', 2, 100)} END)"
)
