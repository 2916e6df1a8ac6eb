"""Cleaning and normalisation of the raw records inputs.

Each function is a lazy DataFrame-to-DataFrame step: it adds no action, so a
caller can chain them and Catalyst prunes columns and pushes filters through.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import cut_width, iso_date, strip_cr
from rollcall.schemas import ATTENDANCE_LETTERS

# Fixed widths of the exported keys: department ids are IDEPT + 4 digits,
# class ids are one letter.
DEPARTMENT_ID_WIDTH = 9
CLASS_ID_WIDTH = 1


def clean_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace ISO timestamp text columns by calendar dates (see ``iso_date``)."""
    return df.withColumns({c: iso_date(c) for c in cols})


def clean_keys(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Cut key columns to their fixed width, dropping trailing carriage returns and suffixes."""
    return df.withColumns({c: cut_width(c, w) for c, w in widths.items()})


def strip_carriage_returns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Delete every carriage return from the given text columns."""
    return df.withColumns({c: strip_cr(c) for c in cols})


def clean_staff(staff: DataFrame) -> DataFrame:
    """Staff with birth and joining dates as dates and department ids cut to nine characters."""
    return clean_keys(clean_dates(staff, ["dob", "doj"]), {"department_id": DEPARTMENT_ID_WIDTH})


def clean_departments(departments: DataFrame) -> DataFrame:
    """Departments with the establishment date as a date."""
    return clean_dates(departments, ["doe"])


def papers_dimension(exam_results: DataFrame) -> DataFrame:
    """Distinct papers as stored: (paper_id, paper_name, semester_name).

    Values are kept exactly, so a second spelling of a paper name is a second
    row. The distinct runs as a partial aggregate before the shuffle, so a
    paper with very many result rows costs one row per map task.
    """
    return exam_results.select("paper_id", "paper_name", "semester_name").distinct()


def marks_fact(exam_results: DataFrame) -> DataFrame:
    """Marks with exact repeats removed: (student_id, paper_id, marks).

    Two different marks for one student and paper (re-sits) both stay; the
    primary-key check reports them.
    """
    return exam_results.select("student_id", "paper_id", "marks").distinct()


def collapse_admissions(admission_requests: DataFrame) -> DataFrame:
    """One row per admission with the distinct department choices listed.

    Dates are cleaned and the admitted department cut to its fixed width
    before grouping, so dirty variants of one admission fall together. The
    choices are the group's distinct non-NULL values, sorted by character
    code and joined with commas; NULL when the group lists none. A group is
    one student's admission, bounded by the number of departments.
    """
    cleaned = clean_keys(
        clean_dates(admission_requests, ["doa", "dob"]),
        {"department_admission": DEPARTMENT_ID_WIDTH},
    )
    choices = F.array_sort(F.collect_set("department_choice"))
    return (
        cleaned.groupBy("student_id", "doa", "dob", "department_admission")
        .agg(choices.alias("choices"))
        .select(
            "student_id",
            "doa",
            "dob",
            "department_admission",
            F.when(F.size("choices") > 0, F.array_join("choices", ",")).alias("department_choices"),
        )
    )


def attendance_long(attendance_counts: DataFrame, paper_totals: DataFrame) -> DataFrame:
    """Resolve the lettered count columns to papers: (student_id, paper_id, attended, total_classes).

    The matrix is unpivoted (NULL cells kept) and joined to the class totals
    on the first character of ``class_id``. The totals are a small dimension
    keyed by letter, so the planner broadcasts them by their measured size.
    """
    long = attendance_counts.unpivot(
        "student_id", list(ATTENDANCE_LETTERS), "class_letter", "attended"
    )
    totals = paper_totals.select(
        "paper_id", "total_classes", cut_width("class_id", CLASS_ID_WIDTH).alias("class_letter")
    )
    return long.join(totals, "class_letter").select(
        "student_id", "paper_id", F.col("attended").cast("int"), "total_classes"
    )
