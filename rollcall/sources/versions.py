"""Partitioned tables whose changes are seen whole or not at all.

A commit writes the changed partitions to a folder of its own. Then it adds a
version: a small text file that names the folder of every partition, the
unchanged ones included. Readers follow the newest version, so a job that fails
part-way leaves the table as it was, and running it again finds every row. The
rows that a job reads are never the files that it writes.

Folders of earlier versions stay for readers that still use them; removing them
is up to the table's owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _place(spark: SparkSession, path: str):
    """A path and its file system (local, HDFS, object store)."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, in order; none if there is no such folder."""
    place, files = _place(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(place)) if files.exists(place) else []


def partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Each partition value of the table's newest version, and the folder that holds its rows."""
    versions = [name for name in _names(spark, f"{path}/versions") if name.isdigit()]
    if not versions:
        return {}
    place, files = _place(spark, f"{path}/versions/{versions[-1]}")
    stream = files.open(place)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return dict(line.split("\t") for line in text.splitlines())


def read_partitions(spark: SparkSession, path: str, schema: StructType, by: str, values: Iterable[object] | None = None) -> DataFrame:
    """The newest version's rows with the columns of ``schema``: all, or those of the given values of the partition column ``by``."""
    folders = partition_folders(spark, path)
    wanted = folders if values is None else {str(v) for v in values} & folders.keys()
    if not wanted:
        return spark.createDataFrame([], schema)
    paths = [f"{path}/data/{folders[v]}/{by}={v}" for v in sorted(wanted)]
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*paths).select(schema.names)


def commit_partitions(spark: SparkSession, rows: DataFrame, path: str, by: str) -> None:
    """Replace the partitions that ``rows`` has rows for; all others stay.

    ``rows`` may read from the table itself. Of two commits at the same time
    the later one fails.
    """
    before = _names(spark, f"{path}/versions")
    folders = partition_folders(spark, path)
    folder = f"commit={uuid.uuid4().hex}"
    # Rows of one value go to few tasks, so that a partition isn't scattered over many small files; large ones are split.
    rows.hint("rebalance", by).write.partitionBy(by).parquet(f"{path}/data/{folder}")
    written = [name.split("=", 1)[1] for name in _names(spark, f"{path}/data/{folder}") if name.startswith(f"{by}=")]
    folders |= dict.fromkeys(written, folder)

    number = int(before[-1]) + 1 if before else 1
    draft, files = _place(spark, f"{path}/drafts/{uuid.uuid4().hex}")
    stream = files.create(draft)
    try:
        stream.write(bytearray("\n".join(f"{value}\t{name}" for value, name in sorted(folders.items())), "utf-8"))
    finally:
        stream.close()
    version, _ = _place(spark, f"{path}/versions/{number:010}")
    files.mkdirs(version.getParent())
    if files.exists(version) or not files.rename(draft, version):
        raise RuntimeError(f"{path} was changed by another job; run this one again")
