"""Intermediate tables of one run, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import run_folder


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Scratch:
    """A fresh folder under the shared checkpoint root for one run of one job.

    ``keep`` writes a table and reads it back, which cuts its lineage: a lost
    executor costs at most the tasks it was running, not the steps before. Tables
    are compressed well, since those of a run add up to several times its input.
    ``drop`` and ``close`` delete only what this object wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_folder(spark, purpose)

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        table.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, name: str) -> None:
        self._delete(f"{self.folder}/{name}")

    def close(self) -> None:
        self._delete(self.folder)

    def _delete(self, folder: str) -> None:
        remove(self.spark, folder)
