"""Repairs of the raw records: one spelling per value, readable dates, one student per case.

Each repair first lists its changes as (old_value, new_value, n_rows), a table
no longer than the column has different values. The repaired rows are made from
that list, so the list and the copies can't disagree. A second run finds
nothing left to change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\r\n"
# Whole values only: the end anchor doesn't pass over a final line end.
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def spelling_changes(rows: DataFrame, column: str) -> DataFrame:
    """Spellings to replace by the most frequent one that differs only in case and in blanks at the ends.

    Equally frequent spellings: the smallest by character code. NULL stays.
    """
    spellings = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value")).agg(F.count("*").alias("n_rows"))
    spellings = spellings.withColumn("alike", F.btrim(F.lower("old_value"), F.lit(BLANKS)))
    chosen = spellings.groupBy("alike").agg(F.min(F.struct(-F.col("n_rows"), "old_value"))["old_value"].alias("new_value"))
    return spellings.join(chosen, "alike").where("old_value != new_value").select("old_value", "new_value", "n_rows")


def replace_values(rows: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``rows`` with the old values of ``column`` replaced by the new ones."""
    renamed = changes.select(F.col("old_value").alias(column), F.col("new_value").alias("_new_value"))
    return rows.join(renamed, column, "left").withColumn(column, F.coalesce("_new_value", column)).select(rows.columns)


def iso_from_day_first(value: Column) -> Column:
    """``31/12/2001`` as ``2001-12-31``; NULL for any other layout and for days that don't exist."""
    iso = F.regexp_replace(value, DAY_FIRST, "$3-$2-$1")
    return F.when(value.rlike(DAY_FIRST) & iso.try_cast("date").isNotNull(), iso)


def date_changes(rows: DataFrame, column: str) -> DataFrame:
    """Dates written day first that can be read."""
    new = iso_from_day_first(F.col(column))
    return rows.where(new.isNotNull()).groupBy(F.col(column).alias("old_value"), new.alias("new_value")).agg(F.count("*").alias("n_rows"))


def joined_id_changes(cases: DataFrame, students: DataFrame) -> DataFrame:
    """Unknown student ids that are two known ones, one after the other: a row for each different one.

    ``students`` may repeat ids. If an id can be cut in several places, the
    shortest known beginning counts.
    """
    known = students.select("student_id").distinct()
    unread = cases.groupBy("student_id").agg(F.count("*").alias("n_rows")).join(known, "student_id", "left_anti")
    halves = unread.where("length(student_id) > 1").select(
        F.col("student_id").alias("old_value"), "n_rows", F.explode(F.expr("sequence(1, length(student_id) - 1)")).alias("cut")
    ).select("*", F.expr("left(old_value, cut)").alias("head"), F.expr("substring(old_value, cut + 1)").alias("tail"))
    for half in ("head", "tail"):
        halves = halves.join(known.withColumnRenamed("student_id", half), half, "left_semi")
    first = halves.groupBy("old_value", "n_rows").agg(F.min(F.struct("cut", "head", "tail")).alias("at"))
    return first.select("old_value", F.explode(F.array_distinct(F.array("at.head", "at.tail"))).alias("new_value"), "n_rows")


def separate_cases(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """``cases`` with a case of its own for both students of each joined id, even if both are the same."""
    ids = changes.groupBy(F.col("old_value").alias("student_id")).agg(F.collect_set("new_value").alias("_ids"))
    both = F.when(F.size("_ids") == 1, F.concat("_ids", "_ids")).when(F.size("_ids") == 2, F.col("_ids")).otherwise(F.array("student_id"))
    return cases.join(ids, "student_id", "left").withColumn("student_id", F.explode(both)).select(cases.columns)
