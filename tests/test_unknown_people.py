"""Unrecognised people against a comparison of all pairs of faces."""

import datetime as dt

import numpy as np
import pytest
from rollcall.plans import attendance
from rollcall.sources.tables import read_table


def expected(rows):
    """``rows`` holds (sighting_id, ts, embedding), one for each unmatched sighting with a complete face."""
    rows = sorted(rows, key=lambda r: r[0])
    faces = np.array([r[2] for r in rows], float)
    close = np.array([np.sqrt(((faces - face) ** 2).sum(1)) <= 0.6 for face in faces])
    person = np.arange(len(rows))
    while (further := np.array([person[c].min() if c.any() else k for k, c in enumerate(close)])).tolist() != person.tolist():
        person = further
    out = []
    for first in sorted(set(person)):
        times = [rows[k][1] for k in np.flatnonzero(person == first)]
        out.append((rows[first][0], list(rows[first][2]), len(times), len({t.date() for t in times}), min(times), max(times)))
    return out


def made_up_sightings():
    """Faces made up for the test: a stranger seen often, a chain of look-alikes, single strangers, a student, and broken rows."""
    rng = np.random.default_rng(5)
    start, centre = dt.datetime(2024, 1, 8, 9), rng.normal(0, 0.1, 128)
    faces = [centre + rng.normal(0, 0.02, 128) for _ in range(90)]
    faces += [np.eye(128)[0] * 3 + np.eye(128)[1] * 0.55 * k for k in range(8)]
    faces += [rng.normal(0, 0.1, 128) for _ in range(25)]
    rows = [(int(n), start + dt.timedelta(hours=7 * k), [float(np.float32(v)) for v in face], bool(k % 2))
            for k, (n, face) in enumerate(zip(rng.permutation(len(faces)), faces))]
    student = (1000, start, [0.5] * 128, True)
    broken = [(1001, start, None, True), (1002, start, [0.1] * 127, True), (1003, start, [None] + [0.1] * 127, True)]
    return rows, student, broken


def test_odd_tables(spark, odd_dir):
    unknown = {r.sighting_id for r in attendance.identity_match(spark, odd_dir).where("student_id = 'Unknown'").collect()}
    rows = {r.sighting_id: (r.sighting_id, r.ts, r.embedding) for r in read_table(spark, odd_dir, "sightings").collect()
            if r.sighting_id in unknown and r.embedding and len(r.embedding) == 128 and None not in r.embedding}
    got = sorted(tuple(r) for r in attendance.unknown_people(spark, odd_dir).collect())
    assert got == expected(rows.values())
