"""Jobs that write tables: the register, the gallery, enrolments, cleaned records and reports.

Every job writes to a location passed in by the caller and can be rerun: a
rerun replaces its own earlier output (whole tables, or only the dates it
covers for the partitioned register).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.operators import attendance as att
from rollcall.operators import identity as idn
from rollcall.operators import prepare, reports
from rollcall.plans import attendance as ap
from rollcall.plans import records as rp
from rollcall.plans.sql_fragments import ADMISSIONS_CTE, LONG_CTE, MARKS_CTE, PAPERS_CTE
from rollcall.schemas import REGISTER_KEY, REGISTER_SCHEMA
from rollcall.sources.csv import export_daily_sheets, read_csv_report, write_csv_report
from rollcall.sources.files import write_table, write_tables
from rollcall.sources.tables import new_run_dir, read_table
from rollcall.sources.versions import commit_partitions, read_partitions

REGISTER_COLUMNS = [*REGISTER_KEY, "present"]


# --- attendance register ---------------------------------------------------------------


def read_register(spark: SparkSession, register_path: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """The stored register, or its rows of some dates: (course_id, student_id, session_date, slot, present)."""
    return read_partitions(spark, register_path, REGISTER_SCHEMA, "session_date", dates)


def upsert_register(
    spark: SparkSession, register_path: str, updates: DataFrame, start: dt.date, end: dt.date
) -> None:
    """Merge ``updates`` (register rows dated ``start`` to ``end``) into the stored register.

    The register is partitioned by ``session_date``. Only the partitions of
    the applied dates are read and merged (an update replaces the row with its
    key; other rows stay), so every other date is untouched and applying the
    same rows again changes nothing. Readers see all of the change or none.
    """
    rows = updates.where(F.col("session_date").between(F.lit(start), F.lit(end))).select(*REGISTER_COLUMNS)
    dates = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    merged = att.merge_register(read_register(spark, register_path, dates), rows)
    commit_partitions(spark, merged, register_path, "session_date")


def enrolled_routed(spark: SparkSession, base_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """Routed flags of enrolled students for the dates ``start`` to ``end``."""
    routed = ap.routed(spark, base_dir, start, end)
    return att.enrolled_only(routed, ap.enrolments(spark, base_dir))


def close_attendance(
    spark: SparkSession, base_dir: str, register_path: str,
    start: dt.date = ap.TERM_START, end: dt.date = ap.TERM_END,
) -> None:
    """Identify, confirm, slot, route and upsert the sightings of ``start`` to ``end`` into the register."""
    upsert_register(spark, register_path, enrolled_routed(spark, base_dir, start, end), start, end)


def attendance_day_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close the whole term into a new register and return its stored rows."""
    register_path = new_run_dir(spark, "register")
    close_attendance(spark, base_dir, register_path)
    return read_register(spark, register_path)


def register_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply January, then the whole term, then January again to a new register; return it.

    The routed rows of the term are computed once and checkpointed, which
    cuts their lineage; each application then takes its dates from them.
    """
    register_path = new_run_dir(spark, "register")
    routed = enrolled_routed(spark, base_dir, ap.TERM_START, ap.TERM_END).checkpoint()
    january = (dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    for start, end in (january, (ap.TERM_START, ap.TERM_END), january):
        upsert_register(spark, register_path, routed, start, end)
    return read_register(spark, register_path)


# --- gallery and enrolments ------------------------------------------------------------


def store_gallery(spark: SparkSession, base_dir: str, gallery_path: str) -> None:
    """Build the recognition gallery from the face templates and write it, replacing any earlier one."""
    idn.store_gallery(ap.gallery(spark, base_dir), gallery_path)


def gallery_enrolment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the gallery in a new folder; return the stored rows."""
    path = new_run_dir(spark, "gallery")
    store_gallery(spark, base_dir, path)
    return spark.read.parquet(path).select("student_id", "enrol_order", "embedding")


def seed_enrolments(spark: SparkSession, base_dir: str, enrolment_path: str) -> None:
    """Write every timetabled course's enrolment (the whole roll list), replacing any earlier one."""
    write_table(ap.enrolments(spark, base_dir), enrolment_path)


def course_enrolment_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed and store every course's enrolment in a new folder; return the stored rows."""
    path = new_run_dir(spark, "enrolments")
    seed_enrolments(spark, base_dir, path)
    return spark.read.parquet(path).select("course_id", "student_id", "student_name")


# --- exports ----------------------------------------------------------------------------


SHEET_SCHEMA = "student_id string, slot1 int, slot2 int, slot3 int, session_date date, day string"


def read_daily_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read exported sheets back: (session_date, day, student_id, slot1, slot2, slot3)."""
    df = spark.read.schema(SHEET_SCHEMA).option("header", True).csv(path)
    return df.select("session_date", "day", "student_id", "slot1", "slot2", "slot3")


def daily_sheet_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the term's sheets, then re-export the first day alone; return the folder read back."""
    path = new_run_dir(spark, "sheets")
    sheets = ap.sheet(spark, base_dir)
    export_daily_sheets(sheets, path)
    export_daily_sheets(sheets.where(F.col("session_date") == F.lit(ap.TERM_START)), path)
    return read_daily_sheets(spark, path)


def chart_data(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The rows behind the four report charts."""
    return {
        "average_attendance": rp.average_attendance(spark, base_dir),
        "admission_trend": rp.admission_trend(spark, base_dir),
        "low_performers_by_department": rp.low_performers_by_department(spark, base_dir),
        "pass_reason_distribution": rp.pass_reason_distribution(spark, base_dir),
    }


def chart_data_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each chart's data as CSV with a header; return (chart_name, path, n_rows) read back."""
    root = new_run_dir(spark, "charts")
    parts = []
    for name, df in chart_data(spark, base_dir).items():
        path = f"{root}/{name}"
        write_csv_report(df, path)
        back = read_csv_report(spark, path, df.schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("chart_name"), F.lit(path).alias("path"), "n_rows"
        ))
    return reduce(DataFrame.unionByName, parts)


def register_wide_export(spark: SparkSession, base_dir: str, course_id: str | None = None) -> DataFrame:
    """One course's term register as a sheet: a row per enrolled student, a 0/1 column per class date.

    The class dates of the course (at most one per term day) are read from
    the schedule to name the columns; the course defaults to the first code
    of the timetable.
    """
    schedule = ap.schedule(spark, base_dir)
    if course_id is None:
        course_id = schedule.agg(F.min("course_id")).first()[0]
    dates = [
        r[0]
        for r in schedule.where(F.col("course_id") == course_id).select("session_date").distinct().orderBy("session_date").collect()
    ]
    return att.register_wide(ap.term_register(spark, base_dir), ap.enrolments(spark, base_dir), course_id, dates)


def report_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the pass-reason report as CSV (replace), append it once more, and read the folder back."""
    path = new_run_dir(spark, "report-csv")
    report = rp.pass_reason_distribution(spark, base_dir)
    write_csv_report(report, path, mode="overwrite")
    write_csv_report(report, path, mode="append")
    return read_csv_report(spark, path, "reason string, n_requests bigint, pct double")


# --- records ingest and reports ------------------------------------------------------------

# Declared keys of the cleaned records tables; the others have none.
CLEAN_KEYS: dict[str, list[str]] = {
    "papers": ["paper_id"],
    "marks": ["student_id", "paper_id"],
    "admissions": ["student_id"],
    "departments": ["department_id"],
    "staff": ["employee_id", "department_id"],
}
RAW_TABLES = (
    "departments", "staff", "exam_results", "admission_requests", "gate_passes",
    "disciplinary_cases", "attendance_counts", "paper_totals",
)
CLEAN_TABLES = ("papers", "marks", "admissions", "departments", "staff", "gate_passes", "suspensions", "attendance_long")


def clean_records(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The ``CLEAN_TABLES`` from the ``RAW_TABLES``: cleaned and normalised."""
    return {
        "papers": prepare.papers_dimension(raw["exam_results"]),
        "marks": prepare.marks_fact(raw["exam_results"]),
        "admissions": prepare.collapse_admissions(raw["admission_requests"]),
        "departments": prepare.clean_departments(raw["departments"]),
        "staff": prepare.clean_staff(raw["staff"]),
        "gate_passes": raw["gate_passes"],
        "suspensions": raw["disciplinary_cases"],
        "attendance_long": prepare.attendance_long(raw["attendance_counts"], raw["paper_totals"]),
    }


def violating_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose declared key is NULL in any part or shared with another row: (table_name, key_values, row_json).

    Each table is partitioned by its key once.
    """
    found = []
    for name, keys in CLEAN_KEYS.items():
        df = tables[name]
        missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        alike = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        bad = df.select("*", (missing | (alike > 1)).alias("_bad")).where("_bad")
        key_values = F.array(*[F.col(k).cast("string") for k in keys])
        found.append(bad.select(F.lit(name).alias("table_name"), key_values.alias("key_values"), F.to_json(F.struct(*df.columns)).alias("row_json")))
    return reduce(DataFrame.unionByName, found)


def records_ingest_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Load, clean, normalise and key-check the records; write the eight cleaned tables.

    Each table is written whole to ``out_dir/<table>`` (replacing an earlier
    run). Rows breaking a declared key are still written, and also copied to
    ``out_dir/quarantine`` as (table_name, key_values, row_json). Returns one
    row per table: (table_name, n_rows, n_key_violations), counted from the
    written files.
    """
    tables = clean_records({name: read_table(spark, base_dir, name) for name in RAW_TABLES})
    write_tables({f"{out_dir}/{name}": tables[name] for name in CLEAN_TABLES})
    write_table(violating_rows({name: spark.read.parquet(f"{out_dir}/{name}") for name in CLEAN_KEYS}), f"{out_dir}/quarantine")
    # Row counts come from the written files; violation counts from the
    # quarantine just written, which holds exactly the violating rows.
    bad = (
        spark.read.parquet(f"{out_dir}/quarantine")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("n_key_violations"))
    )
    sizes = reduce(
        DataFrame.unionByName,
        [
            spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "n_rows")
            for name in CLEAN_TABLES
        ],
    )
    return sizes.join(F.broadcast(bad), "table_name", "left").select(
        "table_name", "n_rows", F.coalesce("n_key_violations", F.lit(0)).cast("long").alias("n_key_violations")
    )


def records_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the folder's records into a new folder; return one count row per written table."""
    return records_ingest_to(spark, base_dir, new_run_dir(spark, "records"))


def twelve_reports(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The records reports by name, over the ``CLEAN_TABLES``."""
    results = reports.student_semester_results(t["marks"], t["papers"])
    return {
        "approved_reason_share": reports.approved_reason_share(t["gate_passes"]),
        "best_pass_reason": reports.best_pass_reason(t["gate_passes"]),
        "substance_incidents_by_department": reports.substance_incidents_by_department(t["suspensions"], t["admissions"]),
        "most_wanted_departments": reports.most_wanted_departments(t["admissions"], t["departments"]),
        "semester_toppers": reports.semester_toppers(results),
        "smallest_departments": reports.smallest_departments(t["admissions"]),
        "medical_pass_outcomes": reports.pass_outcome_probability(t["gate_passes"]),
        "senior_faculty": reports.senior_faculty(t["staff"], rp.SERVICE_AS_OF),
        "attendance_shortfall": reports.attendance_shortfall(t["attendance_long"]),
        "admission_trend": reports.admission_trend(t["admissions"], rp.TREND_DEPARTMENT),
        "low_performers_by_department": reports.low_performers_by_department(
            t["marks"], t["admissions"], rp.LOW_COHORT, rp.LOW_SEMESTER, rp.LOW_CUTOFF
        ),
        "pass_reason_distribution": reports.pass_reason_distribution(t["gate_passes"]),
    }


def run_reports(spark: SparkSession, clean_dir: str, out_dir: str) -> DataFrame:
    """Run the twelve records reports over tables written by ``records_ingest_to``.

    Each report is written to ``out_dir/<report_name>``, replacing an earlier
    one. Returns (report_name, n_rows) counted from the written tables.
    """
    out = twelve_reports({name: spark.read.parquet(f"{clean_dir}/{name}") for name in CLEAN_TABLES})
    write_tables({f"{out_dir}/{name}": df for name, df in out.items()})
    parts = []
    for name in out:
        written = spark.read.parquet(f"{out_dir}/{name}")
        parts.append(written.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report_name"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def records_reports_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the records into a new folder, then run and store the twelve reports from it."""
    root = new_run_dir(spark, "records")
    records_ingest_to(spark, base_dir, f"{root}/clean")
    return run_reports(spark, f"{root}/clean", f"{root}/reports")



# The pass-reason report twice, as the CSV round trip reads it back.
REPORT_CSV_EXPORT_SQL = f"""
SELECT * FROM ({rp.PASS_REASON_DISTRIBUTION_SQL}) a
UNION ALL
SELECT * FROM ({rp.PASS_REASON_DISTRIBUTION_SQL}) b
"""

# The exported sheets read back: every daily sheet row with its weekday name.
DAILY_SHEET_EXPORT_SQL = (
    f"WITH {ap.REGISTER_CTE} SELECT session_date, dayname(session_date) AS day, student_id, slot1, slot2, slot3 "
    "FROM sheet"
)


def _ingest_sql() -> str:
    def kv(source: str, keys: list[str]) -> str:
        any_null = " OR ".join(f"{k} IS NULL" for k in keys)
        return (
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n, bool_or({any_null}) AS hn FROM {source} "
            f"GROUP BY {', '.join(keys)}) x WHERE n > 1 OR hn)"
        )

    sources = {
        "papers": "papers", "marks": "marks", "admissions": "admissions", "departments": "departments",
        "staff": "staff_c", "gate_passes": "gate_passes", "suspensions": "disciplinary_cases",
        "attendance_long": "long",
    }
    parts = []
    for name in CLEAN_TABLES:
        keys = CLEAN_KEYS.get(name)
        bad = kv(sources[name], keys) if keys else "0"
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {sources[name]}) AS n_rows, "
            f"CAST({bad} AS BIGINT) AS n_key_violations"
        )
    return (
        f"WITH {ADMISSIONS_CTE}, {MARKS_CTE}, {PAPERS_CTE}, {LONG_CTE},\n"
        "staff_c AS (SELECT employee_id, substr(department_id, 1, 9) AS department_id FROM staff)\n"
        + "\nUNION ALL ".join(parts)
    )


# Rows and key violations of each cleaned table, as the ingest reports them.
RECORDS_INGEST_SQL = _ingest_sql()

# Rows of each stored report: those of the report queries themselves.
RECORDS_REPORTS_RUN_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({getattr(rp, name.upper() + '_SQL')}) q) AS n_rows"
    for name in (
        "approved_reason_share", "best_pass_reason", "substance_incidents_by_department", "most_wanted_departments",
        "semester_toppers", "smallest_departments", "medical_pass_outcomes", "senior_faculty", "attendance_shortfall",
        "admission_trend", "low_performers_by_department", "pass_reason_distribution",
    )
)
