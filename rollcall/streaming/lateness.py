"""Live presence within a bounded lateness; what arrives later is reported, not counted.

The stream holds arrivals of sightings at the server. An arrival is in time if it
came at most ``lateness`` after the sighting was taken, which depends on nothing
else that has arrived. Check-ins in time and late ones go to a table each.

Every micro-batch writes a folder named after its number in both tables. The
checkpoint keeps the stream's progress, and a batch that is run again after a stop
replaces its own folders, so nothing is lost or doubled. Copies in different
batches are folded when the tables are read; no state grows with the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import slot_of
from rollcall.operators import attendance as att
from rollcall.operators import identity as idn
from rollcall.plans import attendance as ap
from rollcall.sources.files import write_table
from rollcall.sources.tables import new_run_dir, read_table, table_path
from rollcall.streaming.presence import file_stream

# Arrivals later than this after their sighting are reported instead of counted.
LATENESS = dt.timedelta(hours=3)
CHECKIN_COLUMNS = ["sighting_id", "student_id", "session_date", "slot"]
CHECKIN_SCHEMA = "sighting_id long, student_id string, session_date date, slot int, batch long"


def checkin_arrivals(
    deliveries: DataFrame, sightings: DataFrame, gallery: DataFrame | idn.StoredGallery, lateness: dt.timedelta,
    tolerance: float = idn.DEFAULT_TOLERANCE,
) -> DataFrame:
    """Arrivals of confirmed, recognised check-ins in a class slot: ``CHECKIN_COLUMNS`` and ``in_time``.

    Both clocks are compared as written, without time zones.
    """
    wanted = sightings.where(F.col("confirmed") & slot_of("ts").isNotNull())
    # Embeddings compress well, so file sizes understate the sightings: a merge join broadcasts neither side.
    arrived = deliveries.select("sighting_id", "received_at").join(wanted.hint("merge"), "sighting_id")
    known = idn.label_sightings(arrived, gallery, tolerance, keep=("sighting_id", "ts", "received_at")).where(F.col("student_id") != idn.UNKNOWN)
    in_time = F.col("received_at") <= F.col("ts") + F.lit(lateness)
    return att.assign_slot(known).select(*CHECKIN_COLUMNS, in_time.alias("in_time"))


def run_presence_within(
    spark: SparkSession, deliveries: DataFrame, sightings: DataFrame, gallery: DataFrame | idn.StoredGallery,
    in_time_path: str, late_path: str, checkpoint: str, lateness: dt.timedelta = LATENESS,
) -> None:
    """Process the arrivals that are there: check-ins in time go to ``in_time_path``, late ones to ``late_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        try:
            for path, wanted in ((in_time_path, F.col("in_time")), (late_path, ~F.col("in_time"))):
                write_table(batch.where(wanted).select(CHECKIN_COLUMNS), f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()

    arrivals = checkin_arrivals(deliveries, sightings, gallery, lateness)
    arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_checkins(spark: SparkSession, path: str) -> DataFrame:
    """One of the two tables, each check-in once."""
    return spark.read.schema(CHECKIN_SCHEMA).parquet(path).select(CHECKIN_COLUMNS).distinct()


def late_checkins(spark: SparkSession, in_time_path: str, late_path: str) -> DataFrame:
    """Check-ins of which no copy arrived in time."""
    return read_checkins(spark, late_path).join(read_checkins(spark, in_time_path), "sighting_id", "left_anti")


def presence_within(spark: SparkSession, in_time_path: str, late_path: str) -> DataFrame:
    """Per student, date and slot with a check-in: ``present`` (1 if one arrived in time) and ``n_late`` (check-ins that didn't)."""
    in_time = read_checkins(spark, in_time_path).withColumn("late", F.lit(0))
    late = late_checkins(spark, in_time_path, late_path).withColumn("late", F.lit(1))
    return (
        in_time.unionByName(late)
        .groupBy("student_id", "session_date", "slot")
        .agg(F.max(1 - F.col("late")).alias("present"), F.sum("late").cast("long").alias("n_late"))
    )


def presence_stream_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's deliveries into new tables; return who was present in time, and how many check-ins came late."""
    root = new_run_dir(spark, "presence-within")
    run_presence_within(
        spark, file_stream(spark, table_path(base_dir, "sighting_deliveries"), "sighting_deliveries"), read_table(spark, base_dir, "sightings"),
        ap.gallery(spark, base_dir), f"{root}/in-time", f"{root}/late", f"{root}/checkpoint",
    )
    return presence_within(spark, f"{root}/in-time", f"{root}/late")


# Check-ins with an arrival, and whether one of them is at most three hours after the sighting.
PRESENCE_STREAM_LATENESS_SQL = f"""WITH {ap.SLOTTED_CTE},
arrived AS (
    SELECT s.sighting_id, s.student_id, s.session_date, s.slot, bool_or(d.received_at <= s.ts + INTERVAL 3 HOUR) AS in_time
    FROM slotted s JOIN sighting_deliveries d USING (sighting_id) GROUP BY 1, 2, 3, 4
)
SELECT student_id, session_date, slot, max(in_time::INT) AS present, count(*) FILTER (WHERE NOT in_time) AS n_late
FROM arrived GROUP BY 1, 2, 3
"""
