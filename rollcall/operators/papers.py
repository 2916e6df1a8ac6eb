"""Paper means that don't depend on which students sat the paper."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.sources.files import write_table
from rollcall.sources.tables import new_run_dir

# The levels are settled when the squared residual has shrunk to this share of the first one.
SETTLED = 1e-20


def beyond_students(sat: DataFrame, total: Column) -> DataFrame:
    """Per paper, how far its ``total`` lies beyond what its students have on average in all their papers.

    ``near`` is the smallest group among the papers that these students sat.
    """
    of_student = Window.partitionBy("student_id")
    own = F.sum(total).over(of_student) / F.sum("n").over(of_student)
    rows = sat.select("paper_id", (total - F.col("n") * own).alias("beyond"), F.min("group").over(of_student).alias("near"))
    return rows.groupBy("paper_id").agg(F.sum("beyond").alias("beyond"), F.min("near").alias("near"))


def fair_means(marks: DataFrame) -> DataFrame:
    """Each paper's mean mark as if every student of its group had sat it.

    Takes (student_id, paper_id, marks) and returns (paper_id, n_students,
    plain_mean, fair_mean). Every mark is explained by a level of the student
    plus a level of the paper, by least squares. Papers and students connected by
    marks form a group; ``fair_mean`` is the paper's level plus the mean level of
    the group's students. Rows without a paper are left out.

    Putting each student's best level into the equations leaves one for each
    paper. They are solved by conjugate gradients: a step spreads the papers' values
    over the students and back, one shuffle of the marks by student. The same
    pass hands the smallest paper id through each group. Only sums reach the driver.
    """
    spark, folder = marks.sparkSession, new_run_dir(marks.sparkSession, "paper-levels")
    tables = 0

    def store(rows: DataFrame) -> DataFrame:
        nonlocal tables
        tables += 1
        write_table(rows, f"{folder}/{tables}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{tables}")

    def squared(papers: DataFrame) -> float:
        return papers.agg(F.sum(F.col("rest") * F.col("rest") / F.col("n"))).first()[0] or 0.0

    sat = store(
        marks.where("paper_id is not null").groupBy("student_id", "paper_id")
        .agg(F.count("marks").alias("n"), F.sum("marks").cast("double").alias("total")).where("n > 0")
    )
    plain = store(sat.groupBy("paper_id").agg(F.count("*").alias("n_students"), F.sum("n").alias("n"), F.sum("total").alias("total")))
    first = beyond_students(sat.withColumn("group", F.col("paper_id")), F.col("total"))
    papers = store(
        plain.join(first, "paper_id").select(
            "paper_id", "n", F.lit(0.0).alias("level"), F.col("beyond").alias("rest"), (F.col("beyond") / F.col("n")).alias("step"),
            F.col("near").alias("group"),
        )
    )
    left = squared(papers)
    enough, joining = left * SETTLED, True
    while left > enough or joining:
        moved = beyond_students(sat.join(papers.select("paper_id", "step", "group"), "paper_id"), F.col("n") * F.col("step"))
        papers = store(papers.join(moved, "paper_id"))
        curve, joining = papers.agg(F.sum(F.col("step") * F.col("beyond")), F.bool_or(F.col("near") < F.col("group"))).first()
        size = left / curve if left > enough and curve > 0 else 0.0
        papers = papers.withColumns({"level": F.col("level") + size * F.col("step"), "rest": F.col("rest") - size * F.col("beyond")})
        before, left = left, squared(papers) if size else 0.0
        turn = left / before if before else 0.0
        papers = papers.select(
            "paper_id", "n", "level", "rest", (F.col("rest") / F.col("n") + turn * F.col("step")).alias("step"), F.col("near").alias("group")
        )
    levels = papers.select("paper_id", "level", "group")
    students = sat.join(levels, "paper_id").groupBy("student_id").agg(
        (F.sum(F.col("total") - F.col("n") * F.col("level")) / F.sum("n")).alias("own"), F.min("group").alias("group")
    )
    groups = students.groupBy("group").agg(F.avg("own").alias("own"))
    return plain.join(levels, "paper_id").join(groups, "group").select(
        "paper_id", "n_students", (F.col("total") / F.col("n")).alias("plain_mean"), (F.col("level") + F.col("own")).alias("fair_mean")
    )
