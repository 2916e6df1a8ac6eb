"""Live presence and live counts from a stream of camera sightings.

The sightings arrive as files in a folder (or any streaming source with the
sightings schema). Each micro-batch is labelled against the stored gallery by
the same narrow kernel as batch matching, so identification keeps no state.

Deduplication is the stateful step, and its state lives in the query's
checkpoint folder with the source progress, so a stopped query restarts
where it stopped with nothing lost or repeated:

* presence: ``dropDuplicates`` on (student, date, slot), appended to a
  Parquet file sink, which commits each micro-batch exactly once;
* counts: the same deduplication (or on the sighting id for unknown faces)
  feeds a streaming ``groupBy(date, slot).count()`` in update mode; each
  micro-batch upserts the changed counts into a table partitioned by date,
  of which readers see the old or the new version. Replaying a batch writes
  the same counts again, whole dates at a time.

A sighting may arrive days after later-stamped ones and must still count,
so by default no watermark is set and the state keeps every key (one per
presence, or per unknown sighting). Where lateness is known to be bounded,
``lateness`` (for example ``"3 days"``) adds an event-time watermark that
lets Spark evict old keys; rows later than that bound are then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions import CLASS_SLOTS, slot_of, slot_start
from rollcall.operators.identity import DEFAULT_TOLERANCE, UNKNOWN, enrol_gallery, label_sightings
from rollcall.plans import attendance as _att
from rollcall.schemas import RAW_SCHEMAS
from rollcall.sources.files import is_file, path_exists
from rollcall.sources.tables import new_run_dir, read_table, table_path
from rollcall.sources.versions import commit_partitions, read_partitions

PRESENCE_KEY = ["student_id", "session_date", "slot"]
COUNT_KEY = ["session_date", "slot"]


def file_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files under ``source`` (a folder, file or glob) in arrival order, with the declared columns of ``table``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if is_file(spark, source):
        # A file source lists a folder; a one-element glob names a single file.
        parent, name = source.rsplit("/", 1)
        source = f"{parent}/{{{name}}}"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def sighting_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream sighting files (see ``file_stream``)."""
    return file_stream(spark, source, "sightings", files_per_trigger)


def presence_events(
    sightings: DataFrame, gallery: DataFrame, tolerance: float = DEFAULT_TOLERANCE, slots=CLASS_SLOTS
) -> DataFrame:
    """(student_id, session_date, slot, event_time) of confirmed, recognised check-ins in a class slot.

    Stateless. Sightings are filtered before their faces are matched, the
    expensive step. ``event_time`` is the slot's start, the same for every
    check-in of one presence.
    """
    wanted = sightings.where(F.col("confirmed") & slot_of("ts", slots).isNotNull())
    return (
        label_sightings(wanted, gallery, tolerance)
        .where(F.col("student_id") != UNKNOWN)
        .select("student_id", F.to_date("ts").alias("session_date"), slot_of("ts", slots).alias("slot"))
        .withColumn("event_time", slot_start("session_date", "slot", slots))
    )


def unknown_events(
    sightings: DataFrame, gallery: DataFrame, tolerance: float = DEFAULT_TOLERANCE, slots=CLASS_SLOTS
) -> DataFrame:
    """(sighting_id, session_date, slot, event_time) of unrecognised sightings; slot 0 outside every slot."""
    labels = label_sightings(sightings, gallery, tolerance)
    return labels.where(F.col("student_id") == UNKNOWN).select(
        "sighting_id",
        F.to_date("ts").alias("session_date"),
        slot_of("ts", slots, otherwise=0).alias("slot"),
        F.col("ts").cast("timestamp").alias("event_time"),
    )


def deduplicate(events: DataFrame, keys: list[str], lateness: str | None) -> DataFrame:
    """Keep the first row of each key, with the keys held in checkpointed state.

    Without ``lateness`` every key is kept for good, so rows of any lateness
    count once. With it, a watermark on ``event_time`` (which the key
    determines) lets Spark evict keys older than the bound.
    """
    if lateness is None:
        return events.dropDuplicates(keys)
    return events.withWatermark("event_time", lateness).dropDuplicates([*keys, "event_time"])


def run_presence(
    spark: SparkSession, sightings: DataFrame, gallery: DataFrame, sink: str, checkpoint: str,
    tolerance: float = DEFAULT_TOLERANCE, lateness: str | None = None, slots=CLASS_SLOTS,
) -> None:
    """Append each (student, date, slot) presence once to the Parquet table ``sink``."""
    presences = deduplicate(presence_events(sightings, gallery, tolerance, slots), PRESENCE_KEY, lateness)
    q = (
        presences.select(*PRESENCE_KEY)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()


def _counts_schema(count_col: str) -> StructType:
    return StructType().add("session_date", "date").add("slot", "integer").add(count_col, "long")


def upsert_counts(spark: SparkSession, changed: DataFrame, table: str, count_col: str) -> None:
    """Replace the rows of ``table`` (partitioned by date) whose (date, slot) is in ``changed``.

    A micro-batch changes the counts of a bounded set of dates.
    """
    dates = [row[0] for row in changed.select("session_date").distinct().collect()]
    held = read_partitions(spark, table, _counts_schema(count_col), "session_date", dates)
    merged = held.join(changed.select(*COUNT_KEY), COUNT_KEY, "left_anti").unionByName(changed)
    commit_partitions(spark, merged, table, "session_date")


def _run_counts(spark: SparkSession, deduped: DataFrame, count_col: str, table: str, checkpoint: str) -> None:
    counts = deduped.groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias(count_col))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("session_date", F.col("slot").cast("int").alias("slot"), count_col).persist()
        try:
            if not batch.isEmpty():
                upsert_counts(spark, batch, table, count_col)
        finally:
            batch.unpersist()

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_unknown_counts(spark: SparkSession, sightings: DataFrame, gallery: DataFrame, table: str, checkpoint: str,
                       tolerance: float = DEFAULT_TOLERANCE, lateness: str | None = None, slots=CLASS_SLOTS) -> None:
    """Keep ``table``: distinct unknown sightings per (session_date, slot)."""
    deduped = deduplicate(unknown_events(sightings, gallery, tolerance, slots), ["sighting_id"], lateness)
    _run_counts(spark, deduped, "n_unknown", table, checkpoint)


def run_slot_headcount(spark: SparkSession, sightings: DataFrame, gallery: DataFrame, table: str, checkpoint: str,
                       tolerance: float = DEFAULT_TOLERANCE, lateness: str | None = None, slots=CLASS_SLOTS) -> None:
    """Keep ``table``: distinct present students per (session_date, slot)."""
    deduped = deduplicate(presence_events(sightings, gallery, tolerance, slots), PRESENCE_KEY, lateness)
    _run_counts(spark, deduped, "n_present", table, checkpoint)


def read_counts(spark: SparkSession, table: str, count_col: str) -> DataFrame:
    """A count table kept by ``run_unknown_counts`` or ``run_slot_headcount``."""
    return read_partitions(spark, table, _counts_schema(count_col), "session_date")


# --- queries over a folder of input tables -------------------------------------------------


def _inputs(spark: SparkSession, base_dir: str):
    """The folder's sightings as a stream, and the gallery built from its templates."""
    gallery = enrol_gallery(read_table(spark, base_dir, "face_templates"))
    return sighting_stream(spark, table_path(base_dir, "sightings")), gallery


def read_presence(spark: SparkSession, sink: str) -> DataFrame:
    """The presence table written by ``run_presence`` (empty before the first batch)."""
    schema = "student_id string, session_date date, slot int"
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select("student_id", "session_date", "slot")


def presence_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's sightings into a new presence table; return the table."""
    root = new_run_dir(spark, "presence")
    stream, gallery = _inputs(spark, base_dir)
    run_presence(spark, stream, gallery, f"{root}/table", f"{root}/checkpoint")
    return read_presence(spark, f"{root}/table")


def unknown_sightings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's sightings into a new live count of unknown faces; return the counts."""
    root = new_run_dir(spark, "unknown-live")
    stream, gallery = _inputs(spark, base_dir)
    run_unknown_counts(spark, stream, gallery, f"{root}/table", f"{root}/checkpoint")
    return read_counts(spark, f"{root}/table", "n_unknown")


def slot_headcount_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's sightings into a new live headcount per slot; return the counts."""
    root = new_run_dir(spark, "headcount-live")
    stream, gallery = _inputs(spark, base_dir)
    run_slot_headcount(spark, stream, gallery, f"{root}/table", f"{root}/checkpoint")
    return read_counts(spark, f"{root}/table", "n_present")


# --- DuckDB reference SQL: the final rows each stream must hold ----------------------------

PRESENCE_STREAM_SQL = f"""WITH {_att.SLOTTED_CTE}
SELECT DISTINCT student_id, session_date, slot FROM slotted
"""

UNKNOWN_SIGHTINGS_STREAM_SQL = _att.UNKNOWN_SIGHTINGS_BY_SLOT_SQL

SLOT_HEADCOUNT_STREAM_SQL = f"""WITH {_att.SLOTTED_CTE}
SELECT session_date, slot, count(DISTINCT student_id) AS n_present FROM slotted GROUP BY 1, 2
"""
