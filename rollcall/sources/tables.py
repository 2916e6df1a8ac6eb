"""Parquet tables of a records and attendance folder, and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in ``base_dir``: one Parquet file or folder per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one input table, binding the stored columns to its declared schema.

    A declared schema also spares the driver a read of the file footers to
    infer one. Tables without a declared schema (or ``declared=False``) are
    read with the schema stored in the files.
    """
    reader = spark.read
    if declared and name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for staged and job-owned tables: the session's checkpoint folder.

    On a cluster this must be a shared file system path named by
    ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged tables")
        root = tempfile.mkdtemp(prefix="rollcall-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A fresh, unused folder name for one run of a job, under ``root`` or the scratch root."""
    base = root.rstrip("/") if root else scratch_root(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def literal_table(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small dimension (a timetable, a lookup) from rows given in code or configuration."""
    return spark.createDataFrame(rows, schema)
