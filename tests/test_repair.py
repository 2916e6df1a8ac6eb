"""Repairs of the raw records: the list of changes, the repaired copies, and a second run that changes nothing."""

import pytest

from oracle import assert_same, duck, rows_of_spark
from rollcall.operators import repair
from rollcall.plans import repair as plans
from rollcall.sources.files import write_table
from rollcall.sources.tables import read_table, table_path


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_changes_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(plans.records_repair(spark, base), duck(base), plans.RECORDS_REPAIR_SQL)


def test_repaired_copies_need_no_further_repair(spark, odd_dir, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    assert plans.repair_records(spark, odd_dir, once).count() > 0
    write_table(read_table(spark, odd_dir, "admission_requests"), table_path(once, "admission_requests"))
    assert plans.repair_records(spark, once, twice).count() == 0
    for name in ("gate_passes", "exam_results", "staff", "disciplinary_cases"):
        raw, first, second = (read_table(spark, folder, name) for folder in (odd_dir, once, twice))
        assert rows_of_spark(first) == rows_of_spark(second)
        assert first.count() == raw.count() and first.columns == raw.columns


def test_the_most_frequent_spelling_wins(spark):
    words = ["Exam", "Exam", " exam\r", "EXAM\n", "fest", "Fest", "a b", "ab", "", " ", None, None]
    rows = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, k int")
    changes = repair.spelling_changes(rows, "word")
    assert set(map(tuple, changes.collect())) == {(" exam\r", "Exam", 1), ("EXAM\n", "Exam", 1), ("fest", "Fest", 1), (" ", "", 1)}
    got = [r.word for r in repair.replace_values(rows, "word", changes).orderBy("k").collect()]
    assert got == ["Exam"] * 4 + ["Fest"] * 2 + ["a b", "ab", "", "", None, None]


def test_only_real_days_written_day_first_change(spark):
    days = ["31/12/2001", "30/02/2001", "1/2/2001", "31/12/2001\n", "2001-12-31", "12/31/2001", None, "31/12/2001"]
    rows = spark.createDataFrame([(d,) for d in days], "doj string")
    assert list(map(tuple, repair.date_changes(rows, "doj").collect())) == [("31/12/2001", "2001-12-31", 2)]


def test_joined_ids_become_a_case_for_each_student(spark):
    students = spark.createDataFrame([(s,) for s in ("S1", "S2", "S2", "S1S1S1")], "student_id string")
    ids = ["S1S2", "S1S2", "S2S2", "S1", "S1S3", "S3", "S1S1S1", "S1S2S1", "S"]
    cases = spark.createDataFrame([(s, "made up") for s in ids], "student_id string, reason string")
    changes = repair.joined_id_changes(cases, students)
    assert set(map(tuple, changes.collect())) == {("S1S2", "S1", 2), ("S1S2", "S2", 2), ("S2S2", "S2", 1)}
    separate = repair.separate_cases(cases, changes)
    assert separate.columns == cases.columns
    assert sorted(r.student_id for r in separate.collect()) == sorted(["S1", "S2"] * 2 + ["S2"] * 2 + ids[3:])
