"""Groups of rows that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.tables import scratch_root


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) of every linked id; the group id is the smallest id of the group.

    ``links`` holds each link in both directions (``src``, ``dst``). Each
    round an id takes the smallest label among its own, its neighbours' and
    that of the id its label names, until no label changes. Following labels
    doubles the reach every round, so long chains settle in few rounds.
    Labels are checkpointed each round, which cuts the lineage and keeps a
    lost executor from replaying earlier rounds.
    """
    scratch_root(links.sparkSession)
    links = links.checkpoint()
    labels = links.select(F.col("src").alias("id")).distinct().withColumn("group_id", F.col("id"))
    changing = True
    while changing:
        offers = links.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), F.col("group_id").alias("offer"))
        best = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        further = labels.select(F.col("id").alias("group_id"), F.col("group_id").alias("further"))
        least = F.least("group_id", "offer", "further")
        new = labels.join(best, "id", "left").join(further, "group_id", "left").select(
            "id", least.alias("group_id"), (least < F.col("group_id")).alias("changed")
        ).checkpoint()
        labels = new.select("id", "group_id")
        changing = not new.where("changed").isEmpty()
    return labels
