"""Fair paper means against a plain least-squares solution."""

import numpy as np
import pytest

from rollcall.operators.papers import fair_means
from rollcall.plans import records


def expected(rows):
    """The same means from one dense system; the shortest solution is as good as any."""
    rows = [(s, p, m) for s, p, m in set(rows) if p is not None]
    students, papers = (sorted({r[k] for r in rows}) for k in (0, 1))
    left = np.zeros((len(rows), len(students) + len(papers)))
    for row, (s, p, _) in zip(left, rows):
        row[students.index(s)] = row[len(students) + papers.index(p)] = 1
    marks = np.array([r[2] for r in rows], float)
    levels = np.linalg.lstsq(left, marks, rcond=None)[0]
    joined = left.T @ left > 0
    reach = joined
    while (further := reach.astype(float) @ joined > 0).sum() > reach.sum():
        reach = further
    out = {}
    for k, p in enumerate(papers, len(students)):
        group = reach[k, : len(students)]
        own = left[:, k] > 0
        out[p] = (int(joined[k, : len(students)].sum()), marks[own].mean(), levels[k] + levels[: len(students)][group].mean())
    return out


def check(got, want):
    got = {r.paper_id: (r.n_students, r.plain_mean, r.fair_mean) for r in got}
    assert got.keys() == want.keys()
    for paper, values in want.items():
        assert got[paper] == pytest.approx(values, rel=1e-6, abs=1e-6)


def test_groups_resits_and_chains(spark):
    rng = np.random.default_rng(3)
    rows = [(f"s{s}", f"p{p}", int(rng.integers(0, 101))) for s in range(30) for p in rng.choice(9, 4, replace=False)]
    rows += [("s0", rows[0][1], 7), ("s1", None, 50)]  # a re-sit, and a mark without a paper
    rows += [(f"c{k}", f"chain{k + d:02}", 10 * d + k * k % 37) for k in range(12) for d in (0, 1)]
    rows += [("alone", "single", 41), ("x", "whole 1", 30), ("y", "whole 1", 60), ("x", "whole 2", 10), ("y", "whole 2", 90)]
    got = fair_means(spark.createDataFrame(rows, "student_id string, paper_id string, marks int").distinct()).collect()
    check(got, expected(rows))
    whole = {r.paper_id: r for r in got}["whole 2"]
    assert whole.fair_mean == pytest.approx(whole.plain_mean)


def test_no_marks(spark):
    assert fair_means(spark.createDataFrame([], "student_id string, paper_id string, marks int")).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_given_tables(spark, request, which):
    base = request.getfixturevalue(which)
    check(records.fair_paper_means(spark, base).collect(), expected([tuple(r) for r in records.marks_fact(spark, base).collect()]))
