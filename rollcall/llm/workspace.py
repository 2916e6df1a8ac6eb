"""Intermediate tables of multi-step jobs, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.tables import scratch_root


class Workspace:
    """A folder of its own in the shared checkpoint folder (``spark.checkpoint.dir``) for one run of a job.

    A stored table survives the loss of executors and cuts the lineage: later
    steps read it instead of repeating the work.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.path = f"{scratch_root(spark)}/run-{uuid.uuid4().hex}"
        self.tables = 0

    def store(self, frame: DataFrame) -> DataFrame:
        """Write the rows as Parquet and return them as read from there."""
        self.tables += 1
        path = f"{self.path}/table-{self.tables}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, *frames: DataFrame) -> None:
        """Delete tables that ``store`` returned, once nothing reads them any more."""
        for frame in frames:
            for folder in {name.rsplit("/", 1)[0] for name in frame.inputFiles()}:
                if f"{self.path.split(':')[-1]}/table-" in folder:
                    place = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                    place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
