"""Approximate queries against exact brute force, and rerun safety of the jobs and streams."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import duck
from rollcall.plans import attendance, jobs, records
from rollcall.sources.tables import new_run_dir, table_path
from rollcall.sources.versions import partition_folders
from rollcall.streaming import presence


@pytest.fixture(scope="module")
def mid(mid_dir):
    return mid_dir


def test_approximate_headcount_within_five_percent(spark, mid):
    exact = attendance.slotted(spark, mid).groupBy("session_date").agg(F.count_distinct("student_id").alias("n"))
    approx = attendance.approximate_daily_headcount(spark, mid)
    joined = exact.join(approx, "session_date", "full").collect()
    assert joined and all(abs(r.approx_students - r.n) <= 0.05 * r.n for r in joined)


def test_quantiles_within_two_percent_of_exact(spark, mid):
    got = {r.semester_name: r for r in records.semester_percentage_quantiles(spark, mid).collect()}
    want = duck(mid).execute(records.SEMESTER_PERCENTAGE_QUANTILES_SQL).fetchall()
    assert len(got) == len(want)
    for sem, p10, p50, p90 in want:
        for g, w in ((got[sem].p10, p10), (got[sem].p50, p50), (got[sem].p90, p90)):
            assert abs(g - float(w)) <= 0.02 * abs(float(w))


def test_lookalike_groups_equal_brute_force_components(spark, mid):
    gallery = attendance.gallery(spark, mid).toPandas()
    import numpy as np

    emb = np.array([np.asarray(e, dtype=float) for e in gallery.embedding])
    ids = list(gallery.student_id)
    parent = list(range(len(ids)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i + 1, len(ids)):
            if np.sqrt(((emb[i] - emb[j]) ** 2).sum()) <= 0.6:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(ids)):
        groups.setdefault(find(i), []).append(ids[i])
    want = sorted((s, min(g), len(g)) for g in groups.values() if len(g) > 1 for s in g)
    got = sorted(tuple(r) for r in attendance.lookalike_groups(spark, mid).collect())
    assert got == want


def test_register_job_rerun_and_partial_rerun_leave_same_rows(spark, odd_dir):
    path = new_run_dir(spark, "register-test")
    jobs.close_attendance(spark, odd_dir, path)
    first = sorted(tuple(r) for r in jobs.read_register(spark, path).collect())
    jobs.close_attendance(spark, odd_dir, path)
    import datetime as dt

    jobs.close_attendance(spark, odd_dir, path, dt.date(2024, 2, 1), dt.date(2024, 2, 10))
    assert sorted(tuple(r) for r in jobs.read_register(spark, path).collect()) == first
    assert partition_folders(spark, path).keys() == {r[2].isoformat() for r in first}


def test_records_ingest_rerun_replaces_output(spark, odd_dir):
    out = new_run_dir(spark, "ingest-test")
    a = sorted(tuple(r) for r in jobs.records_ingest_to(spark, odd_dir, out).collect())
    b = sorted(tuple(r) for r in jobs.records_ingest_to(spark, odd_dir, out).collect())
    assert a == b
    quarantine = spark.read.parquet(f"{out}/quarantine")
    by_table = {r.table_name: r.n for r in quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_table == {name: n for name, _, n in a if n}


def test_daily_sheet_export_rewrites_only_that_day(spark, odd_dir):
    got = jobs.daily_sheet_export(spark, odd_dir)
    want = attendance.sheet(spark, odd_dir)
    assert got.count() == want.count()
    assert got.select("day").distinct().count() == 7


def test_presence_stream_survives_stop_and_restart(spark, odd_dir, tmp_path):
    # Split the sightings into arrival-ordered files, run part of the stream,
    # then restart from the checkpoint with more files present.
    sightings = pq.read_table(table_path(odd_dir, "sightings"))
    src = tmp_path / "src"
    src.mkdir()
    chunks = [sightings.slice(i, 300) for i in range(0, sightings.num_rows, 300)]

    def drop(k):
        pq.write_table(chunks[k], src / f"part-{k:03d}.parquet")

    gallery = attendance.gallery(spark, odd_dir)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for k in range(2):
        drop(k)
    presence.run_presence(spark, presence.sighting_stream(spark, str(src), 1), gallery, sink, ckpt)
    for k in range(2, len(chunks)):
        drop(k)
    presence.run_presence(spark, presence.sighting_stream(spark, str(src), 1), gallery, sink, ckpt)
    got = presence.read_presence(spark, sink)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    want = duck(odd_dir).execute(presence.PRESENCE_STREAM_SQL).fetchall()
    assert set(rows) == set(want)


def test_unknown_count_stream_restart_counts_each_sighting_once(spark, odd_dir, tmp_path):
    sightings = pq.read_table(table_path(odd_dir, "sightings"))
    src = tmp_path / "src"
    src.mkdir()
    half = sightings.num_rows // 2
    pq.write_table(sightings.slice(0, half), src / "a.parquet")
    gallery = attendance.gallery(spark, odd_dir)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    presence.run_unknown_counts(spark, presence.sighting_stream(spark, str(src), 1), gallery, table, ckpt)
    # The second file repeats early rows, as re-sent copies do.
    pq.write_table(pa.concat_tables([sightings.slice(half), sightings.slice(0, 50)]), src / "b.parquet")
    presence.run_unknown_counts(spark, presence.sighting_stream(spark, str(src), 1), gallery, table, ckpt)
    got = sorted(tuple(r) for r in presence.read_counts(spark, table, "n_unknown").collect())
    want = sorted(duck(odd_dir).execute(presence.UNKNOWN_SIGHTINGS_STREAM_SQL).fetchall())
    assert got == want


def test_bounded_lateness_matches_exact_when_rows_are_within_it(spark, mid_dir, tmp_path):
    # The sf0.01 sightings are at most two days late, so a three-day bound loses nothing.
    sightings = pq.read_table(table_path(mid_dir, "sightings"))
    src = tmp_path / "src"
    src.mkdir()
    for k, i in enumerate(range(0, sightings.num_rows, 250)):
        pq.write_table(sightings.slice(i, 250), src / f"part-{k:03d}.parquet")
    gallery = attendance.gallery(spark, mid_dir)
    table, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    presence.run_slot_headcount(
        spark, presence.sighting_stream(spark, str(src), 2), gallery, table, ckpt, lateness="3 days"
    )
    got = sorted(tuple(r) for r in presence.read_counts(spark, table, "n_present").collect())
    want = sorted(duck(mid_dir).execute(presence.SLOT_HEADCOUNT_STREAM_SQL).fetchall())
    assert got == want


def test_stored_reports_equal_the_report_queries(spark, odd_dir):
    root = new_run_dir(spark, "reports-test")
    jobs.records_ingest_to(spark, odd_dir, f"{root}/clean")
    counts = {r.report_name: r.n_rows for r in jobs.run_reports(spark, f"{root}/clean", f"{root}/out").collect()}
    assert len(counts) == 12
    for name, n in counts.items():
        stored = spark.read.parquet(f"{root}/out/{name}")
        query = getattr(records, name)(spark, odd_dir)
        want = sorted(map(tuple, query.collect()), key=str)
        got = sorted(map(tuple, stored.select(*query.columns).collect()), key=str)
        assert got == want and n == len(want), name
