"""The register closed night by night, and the versioned partitions that keep it whole, on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rollcall.plans import nightly
from rollcall.schemas import REGISTER_SCHEMA
from rollcall.sources.versions import commit_partitions, partition_folders, read_partitions

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2024, 1, day) for day in (8, 9, 10))


def face(k):
    """A made-up face, at distance 1.4 from every other."""
    return [float(i == k) for i in range(128)]


def at(day, clock):
    return dt.datetime.combine(day, dt.time.fromisoformat(clock))


def test_commits_replace_whole_partitions_and_refuse_a_race(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")

    def rows(*days, present):
        return spark.createDataFrame([("X", "ann", day, 1, present) for day in days], REGISTER_SCHEMA)

    def read(values=None):
        return sorted((r.session_date, r.present) for r in read_partitions(spark, path, REGISTER_SCHEMA, "session_date", values).collect())

    assert read() == []
    commit_partitions(spark, rows(MONDAY, TUESDAY, present=0), path, "session_date")
    commit_partitions(spark, read_partitions(spark, path, REGISTER_SCHEMA, "session_date", [TUESDAY]).withColumn("present", F.lit(1)), path, "session_date")
    assert read() == [(MONDAY, 0), (TUESDAY, 1)] and read([TUESDAY, WEDNESDAY]) == [(TUESDAY, 1)]

    # Another job commits while this one is writing.
    from rollcall.sources import versions

    def slow(spark, path):
        found = partition_folders(spark, path)
        monkeypatch.undo()
        commit_partitions(spark, rows(MONDAY, present=1), path, "session_date")
        return found

    monkeypatch.setattr(versions, "partition_folders", slow)
    with pytest.raises(RuntimeError, match="another job"):
        commit_partitions(spark, rows(WEDNESDAY, present=1), path, "session_date")
    assert read() == [(MONDAY, 1), (TUESDAY, 1)]


def test_last_warnings_on_either_side_of_the_limit(spark):
    # 8 sessions allow 2 absences.
    def term(student, *missed):
        return [("X", student, MONDAY + dt.timedelta(days=k), 1, int(k not in missed)) for k in range(8)]

    register = spark.createDataFrame(term("a", 1) + term("b", 1, 4) + term("c", 0, 2, 6), REGISTER_SCHEMA)
    got = {r.student_id: (r.absences_allowed, r.warned_on.day, r.lost_on and r.lost_on.day) for r in nightly.last_warnings(register).collect()}
    assert got == {"b": (2, 12, None), "c": (2, 10, 14)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (nightly.delivered_register, nightly.REGISTER_NIGHTLY_CLOSE_SQL),
        (nightly.misattributed_attendance, nightly.MISATTRIBUTED_ATTENDANCE_SQL),
        (nightly.attendance_last_warnings, nightly.ATTENDANCE_LAST_WARNINGS_SQL),
    ],
)
def test_reports_match_reference_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)


def test_all_nights_give_the_register_of_one_pass(spark, small_dir):
    assert_same(nightly.register_nightly_close(spark, small_dir), duck(small_dir), nightly.REGISTER_NIGHTLY_CLOSE_SQL)
