"""Reports about single students and about how many are away: record cards, forecasts, passes in use."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.operators.reports import PAPERS_PER_SEMESTER

# How strongly a forecast is drawn to the student's own mean, as a share of the students it learns from.
RIDGE = 0.02


def students_away(passes: DataFrame) -> DataFrame:
    """Students on a used gate pass per date: (away_date, n_students), without dates on which nobody is away.

    Overlapping passes of a student are merged first. Each merged stay then adds
    one student on its first date and takes one off after its last, so a long pass
    costs two rows, and the running total has one row per date of change.
    """
    used = passes.where((F.col("use_status") == "Used") & F.col("student_id").isNotNull() & (F.col("pat_date") >= F.col("paf_date")))
    of_student = Window.partitionBy("student_id").orderBy("paf_date", "pat_date")
    back = F.max("pat_date").over(of_student.rowsBetween(Window.unboundedPreceding, -1))
    stays = (
        used.select("student_id", "paf_date", "pat_date", F.coalesce(F.col("paf_date") > back, F.lit(True)).cast("int").alias("new"))
        .withColumn("stay", F.sum("new").over(of_student))
        .groupBy("student_id", "stay")
        .agg(F.min("paf_date").alias("first"), F.max("pat_date").alias("last"))
    )
    ends = [(F.col("first"), 1), (F.date_add("last", 1), -1)]
    changes = (
        stays.select(F.inline(F.array(*[F.struct(date.alias("date"), F.lit(n).alias("n")) for date, n in ends])))
        .groupBy("date")
        .agg(F.sum("n").alias("n"))
    )
    in_order = Window.orderBy("date")  # bounded by the days that the passes span
    periods = changes.select("date", F.sum("n").over(in_order).alias("n_students"), F.lead("date").over(in_order).alias("until")).where("n_students > 0")
    days = F.explode(F.sequence("date", F.date_sub("until", 1)))
    return periods.select(days.alias("away_date"), "n_students")


def record_cards(admissions: DataFrame, results: DataFrame, shortfall: DataFrame, passes: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per admitted student with counts from every record kept about them.

    Exact copies of passes and cases count once. Each table is reduced to a row
    per student before it is joined, so all joins find their rows in place.
    """
    departments = F.array_sort(F.collect_set("department_admission"))
    cards = admissions.groupBy("student_id").agg(departments.alias("d")).select(
        "student_id", F.when(F.size("d") > 0, F.array_join("d", ",")).alias("departments")
    )
    parts = [
        results.groupBy("student_id").agg(
            F.count("*").alias("n_semesters"), F.avg(F.col("total_marks") / PAPERS_PER_SEMESTER).alias("mean_percentage")
        ),
        shortfall.groupBy("student_id").agg(F.count_distinct("paper_id").alias("n_short_papers")),
        passes.where("approval_status = 'Approved'").distinct().groupBy("student_id").agg(F.count("*").alias("n_approved_passes")),
        cases.distinct().groupBy("student_id").agg(F.count("*").alias("n_suspensions")),
    ]
    for part in parts:
        cards = cards.join(part, "student_id", "left")
    counts = ["n_semesters", "n_short_papers", "n_approved_passes", "n_suspensions"]
    return cards.fillna(0, counts).select(
        "student_id", "departments", "n_semesters", "mean_percentage", "n_short_papers", "n_approved_passes", "n_suspensions"
    )


def forecast_results(
    results: DataFrame, learn_from: Column, forecast_for: Column, known: Sequence[str], wanted: str, ridge: float = RIDGE
) -> DataFrame:
    """Forecast the percentage of semester ``wanted`` from the semesters ``known``.

    Returns (student_id, predicted_percentage, actual_percentage) for the students
    of ``forecast_for`` with any known semester. A linear model is fitted by least
    squares to those of ``learn_from``. It starts from the mean of a student's
    known semesters and adds how far each lies from it; a missing one adds nothing.
    Spark sums the products, and the driver solves a system with one row per
    feature. Without anyone to learn from, the forecast is the mean itself.
    """
    wide = (
        results.where(F.col("semester_name").isin(*known, wanted))
        .groupBy("student_id")
        .agg(*[F.max(F.when(F.col("semester_name") == s, F.col("percentage"))).alias(f"s{k}") for k, s in enumerate([*known, wanted])])
        .withColumnRenamed(f"s{len(known)}", "actual_percentage")
    )
    marks = [F.col(f"s{k}") for k in range(len(known))]
    present = F.array_compact(F.array(*marks))
    rows = wide.where(F.size(present) > 0).withColumn("mean", F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / F.size(present))
    features = [F.lit(1.0), F.col("mean"), *[F.coalesce(m - F.col("mean"), F.lit(0.0)) for m in marks]]

    past = rows.where(learn_from & F.col("actual_percentage").isNotNull())
    rest = F.col("actual_percentage") - F.col("mean")
    products = [F.sum(a * b) for a in features for b in [*features, rest]]
    sums = np.array(past.agg(*products).first(), dtype=float).reshape(len(features), -1)
    weights = np.zeros(len(features))
    if sums[0, 0] > 0:
        scale = np.sqrt(np.maximum(np.diag(sums[:, :-1]), 1e-9))
        system = sums[:, :-1] / np.outer(scale, scale)
        penalty = ridge * np.diag([0.0, 0.0, *[1.0] * len(marks)]) + 1e-9 * np.eye(len(features))
        weights = np.linalg.solve(system + penalty, sums[:, -1] / scale) / scale
    forecast = F.col("mean")
    for weight, feature in zip(weights.tolist(), features, strict=True):
        forecast = forecast + feature * weight
    return rows.where(forecast_for).select("student_id", forecast.alias("predicted_percentage"), "actual_percentage")
