"""The command line lists the named queries and runs one over a tables folder."""

import subprocess
import sys

from rollcall.__main__ import main
from rollcall.catalog import all_queries


def test_catalog_names_every_query_module_function():
    names = all_queries()
    for expected in ("attendance_shortfall", "identity_match", "attendance_day_close", "presence_stream"):
        assert expected in names


def test_list_prints_the_names():
    out = subprocess.run([sys.executable, "-m", "rollcall", "--list"], capture_output=True, text=True, check=True)
    assert "semester_toppers" in out.stdout.split()


def test_runs_a_query_to_a_csv_folder(spark, small_dir, tmp_path):
    target = str(tmp_path / "out")
    assert main(["best_pass_reason", small_dir, "--out", target, "--format", "csv"]) == 0
    back = spark.read.option("header", True).option("multiLine", True).csv(target)
    assert back.columns == ["reason", "probability"] and back.count() == 1
