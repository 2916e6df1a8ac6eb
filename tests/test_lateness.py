"""Presence within a bounded lateness: hand-made arrivals, a stop during a batch, and the reference SQL."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from oracle import assert_same, duck
from rollcall.plans import attendance
from rollcall.schemas import RAW_SCHEMAS
from rollcall.sources.tables import read_table, table_path
from rollcall.streaming import lateness, presence

NINE = dt.datetime(2024, 1, 8, 9)


def hours(n, micros=0):
    return NINE + dt.timedelta(hours=n, microseconds=micros)


def test_arrivals_count_up_to_the_limit_and_are_reported_beyond(spark, tmp_path):
    # Made-up faces, at distance 1.4 from each other.
    ann, bob = ([float(i == k) for i in range(128)] for k in (0, 1))
    gallery = spark.createDataFrame([("ann", 1, ann), ("bob", 2, bob)], "student_id string, enrol_order long, embedding array<float>")
    sightings = [(1, NINE, ann, True), (2, NINE, ann, True), (3, NINE, bob, True), (4, NINE, bob, True), (5, hours(12), bob, True), (6, NINE, bob, None)]
    arrivals = [(1, hours(3)), (2, hours(3, 1)), (3, hours(3, 1)), (3, hours(50)), (4, hours(30)), (5, hours(12)), (6, hours(0))]
    source = tmp_path / "arrivals"
    rows = [(k, *arrival) for k, arrival in enumerate(arrivals)]
    spark.createDataFrame(rows, RAW_SCHEMAS["sighting_deliveries"]).repartition(4).write.parquet(str(source))

    def run(limit):
        paths = [str(tmp_path / f"{name}-{limit}") for name in ("in-time", "late")]
        stream = presence.file_stream(spark, str(source), "sighting_deliveries", files_per_trigger=1)
        seen = spark.createDataFrame(sightings, RAW_SCHEMAS["sightings"])
        lateness.run_presence_within(spark, stream, seen, gallery, *paths, str(tmp_path / f"c-{limit}"), dt.timedelta(hours=limit))
        return {r.student_id: (r.present, r.n_late) for r in lateness.presence_within(spark, *paths).collect()}

    assert run(3) == {"ann": (1, 1), "bob": (0, 2)}
    assert run(40) == {"ann": (1, 0), "bob": (1, 0)}


def test_a_stop_during_a_batch_loses_and_doubles_nothing(spark, odd_dir, tmp_path, monkeypatch):
    deliveries = pq.read_table(table_path(odd_dir, "sighting_deliveries"))
    (tmp_path / "source").mkdir()
    for k, start in enumerate(range(0, deliveries.num_rows, 400)):
        pq.write_table(deliveries.slice(start, 400), tmp_path / "source" / f"part-{k}.parquet")
    paths, written = [str(tmp_path / name) for name in ("in-time", "late")], []

    def run():
        stream = presence.file_stream(spark, str(tmp_path / "source"), "sighting_deliveries", files_per_trigger=1)
        gallery = attendance.gallery(spark, odd_dir)
        lateness.run_presence_within(spark, stream, read_table(spark, odd_dir, "sightings"), gallery, *paths, str(tmp_path / "checkpoint"))

    write = lateness.write_table

    def stop_in_second_batch(frame, path):
        write(frame, path)
        written.append(path)
        if path.endswith("in-time/batch=1"):
            raise RuntimeError("stopped")

    monkeypatch.setattr(lateness, "write_table", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    run()
    assert len(written) == 3
    assert_same(lateness.presence_within(spark, *paths), duck(odd_dir), lateness.PRESENCE_STREAM_LATENESS_SQL)


def test_stream_matches_reference_sql(spark, mid_dir):
    assert_same(lateness.presence_stream_lateness(spark, mid_dir), duck(mid_dir), lateness.PRESENCE_STREAM_LATENESS_SQL)
