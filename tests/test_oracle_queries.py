"""Every query with reference SQL returns exactly the rows DuckDB computes over the same tables."""

import pytest

from oracle import assert_same, duck
from rollcall.plans import attendance, jobs, records
from rollcall.streaming import presence


def _pairs(module, rename=None):
    rename = rename or {}
    out = []
    for name in dir(module):
        if name.endswith("_SQL") and name[:-4].lower() not in ("short_pct",):
            query = name[:-4].lower()
            fn = getattr(module, rename.get(query, query), None)
            if callable(fn):
                out.append(pytest.param(fn, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{query}"))
    return out


CASES = (
    _pairs(records)
    + _pairs(attendance, {"gallery_enrolment": "gallery", "attendance_day_close": "term_register",
                          "course_enrolment": "course_enrolment"})
    + _pairs(jobs)
)


@pytest.mark.parametrize("query, sql", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql, digits=6)


@pytest.mark.parametrize("name", ["presence_stream", "unknown_sightings_stream", "slot_headcount_stream"])
def test_streams_match_reference_sql(spark, odd_dir, name):
    assert_same(getattr(presence, name)(spark, odd_dir), duck(odd_dir), getattr(presence, name.upper() + "_SQL"), digits=6)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.attendance_day_close, attendance.ATTENDANCE_DAY_CLOSE_SQL),
        (jobs.register_upsert, attendance.ATTENDANCE_DAY_CLOSE_SQL),
        (jobs.gallery_enrolment, attendance.GALLERY_ENROLMENT_SQL),
        (jobs.course_enrolment_seed, attendance.COURSE_ENROLMENT_SQL),
    ],
)
def test_jobs_store_the_reference_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, digits=6)
