"""Intermediate tables of the corpus jobs, written to the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pharmaspark.session import checkpoint_root


class Scratch:
    """A new folder under `spark.checkpoint.dir` for the tables of one job.

    Writing a table cuts lineage and survives lost executors. `drop` deletes a
    table that this object wrote once nothing reads it any more; tables behind a
    returned (lazy) result stay.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` and return the written table, whose size the planner then knows."""
        df.write.parquet(f"{self.root}/{name}")
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables written by this object."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            if name in self.written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(conf).delete(path, True)
                self.written.discard(name)
