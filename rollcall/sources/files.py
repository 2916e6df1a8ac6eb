"""File sinks: Parquet tables, whole or by partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet. With ``partition_by`` and ``mode="overwrite"`` only
    the partitions present in ``df`` are replaced (dynamic partition overwrite)."""
    w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_tables(outputs: Mapping[str, DataFrame], parallelism: int = 4) -> None:
    """Write several independent tables (path -> DataFrame), as concurrent Spark jobs.

    Each write is its own job; submitting them from a few threads lets the
    scheduler overlap small jobs instead of running them one after another.
    The first failure is raised after all writes have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(write_table, df, path) for path, df in outputs.items()]
    for f in futures:
        f.result()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
