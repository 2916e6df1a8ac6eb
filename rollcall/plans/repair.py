"""The job that repairs the raw records before the reports read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import repair
from rollcall.sources.files import write_table, write_tables
from rollcall.sources.tables import new_run_dir, read_table, table_path

SPELLED = {"gate_passes": "reason", "exam_results": "paper_name"}
STAFF_DATES = ("dob", "doj")


def repair_records(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write repaired copies of four records tables to ``out_dir`` and return the list of changes.

    The copies keep the names and columns of the raw tables, so every report runs
    on them unchanged; the raw tables stay as they are. The list is stored beside
    them as ``changes``: (table_name, column_name, old_value, new_value, n_rows).
    """
    raw = {name: read_table(spark, base_dir, name) for name in (*SPELLED, "staff", "disciplinary_cases")}
    found = {(table, column): repair.spelling_changes(raw[table], column) for table, column in SPELLED.items()}
    found |= {("staff", column): repair.date_changes(raw["staff"], column) for column in STAFF_DATES}
    found["disciplinary_cases", "student_id"] = repair.joined_id_changes(
        raw["disciplinary_cases"], read_table(spark, base_dir, "admission_requests")
    )
    path = table_path(out_dir, "changes")
    for number, ((table, column), changes) in enumerate(found.items()):
        named = changes.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "old_value", "new_value", "n_rows")
        write_table(named, path, mode="append" if number else "overwrite")
    changes = spark.read.schema(named.schema).parquet(path)

    def of(table: str, column: str) -> DataFrame:
        return changes.where((F.col("table_name") == table) & (F.col("column_name") == column))

    repaired = {table: repair.replace_values(raw[table], column, of(table, column)) for table, column in SPELLED.items()}
    repaired["staff"] = raw["staff"].withColumns({c: F.coalesce(repair.iso_from_day_first(F.col(c)), c) for c in STAFF_DATES})
    repaired["disciplinary_cases"] = repair.separate_cases(raw["disciplinary_cases"], of("disciplinary_cases", "student_id"))
    write_tables({table_path(out_dir, name): rows for name, rows in repaired.items()})
    return changes


def records_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair spellings, unread dates and run-together ids into a new folder, and list every change."""
    return repair_records(spark, base_dir, new_run_dir(spark, "repaired"))


def _spelling_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, old_value, new_value, n_rows
FROM (SELECT {column} AS old_value, count(*) AS n_rows,
             first({column}) OVER (PARTITION BY trim(lower({column}), ' ' || chr(9) || chr(10) || chr(13))
                                   ORDER BY count(*) DESC, {column}) AS new_value
      FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}) s
WHERE old_value <> new_value"""


def _dates_sql(column: str) -> str:
    return f"""
SELECT 'staff', '{column}', {column}, strftime(try_strptime({column}, '%d/%m/%Y'), '%Y-%m-%d'), count(*)
FROM staff WHERE regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime({column}, '%d/%m/%Y') IS NOT NULL
GROUP BY {column}"""


RECORDS_REPAIR_SQL = "\nUNION ALL ".join(
    [*(_spelling_sql(table, column) for table, column in SPELLED.items()), *map(_dates_sql, STAFF_DATES), """
SELECT DISTINCT 'disciplinary_cases', 'student_id', old_value, unnest([a, b]), n_rows
FROM (SELECT c.student_id AS old_value, a.student_id AS a, b.student_id AS b, count(*) AS n_rows
      FROM disciplinary_cases c
      JOIN (SELECT DISTINCT student_id FROM admission_requests) a ON starts_with(c.student_id, a.student_id)
      JOIN (SELECT DISTINCT student_id FROM admission_requests) b ON c.student_id = a.student_id || b.student_id
      WHERE c.student_id NOT IN (SELECT student_id FROM admission_requests)
      GROUP BY ALL) j"""]
)
