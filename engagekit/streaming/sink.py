"""Idempotent micro-batch sink.

``BatchTable`` writes each micro-batch under ``batch_id=<n>`` with dynamic partition
overwrite: a batch that is replayed after a restart rewrites the same partition, so
nothing is lost or doubled.  Batches that add up can be merged into a snapshot, which later
reads take instead of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


COMPACT_BATCHES = 16


def read_if_any(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class BatchTable:
    """A Parquet table written one micro-batch at a time.

    ``<path>/batches`` holds the batches, ``<path>/snapshots`` merged rows, and ``<path>/merged`` lists the
    snapshots with the last batch that each includes.  A snapshot is listed after it is complete, so a
    merge that stops half-way changes nothing.
    """

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path.rstrip("/"), schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(int(batch_id)))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("batch_id").parquet(f"{self.path}/batches"))

    def since(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of the batches after ``batch_id``, with their batch."""
        schema = StructType([*self.schema.fields, StructField("batch_id", IntegerType())])
        return read_if_any(spark, f"{self.path}/batches", schema).where(F.col("batch_id") > batch_id)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """The newest snapshot and the rows of all later batches."""
        newest = self._newest(spark)
        if newest is None:
            return self.since(spark, -1).drop("batch_id")
        snapshot = spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/{newest['folder']}")
        return snapshot.unionByName(self.since(spark, newest["last"]).drop("batch_id"))

    def compact(self, spark: SparkSession, merge: Callable[[DataFrame], DataFrame], after: int = COMPACT_BATCHES) -> None:
        """Merge the snapshot and later batches into a new snapshot once there are ``after`` such batches."""
        newest = self._newest(spark)
        later = self.since(spark, newest["last"] if newest else -1).agg(F.count_distinct("batch_id").alias("n"), F.max("batch_id").alias("last")).first()
        if later["n"] < after:
            return
        folder = uuid.uuid4().hex
        merge(self.read_all(spark)).write.parquet(f"{self.path}/snapshots/{folder}")
        entry = spark.createDataFrame([(folder, later["last"])], "folder string, last int")
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/merged")

    def _newest(self, spark: SparkSession):
        return read_if_any(spark, f"{self.path}/merged", "folder string, last int").orderBy(F.desc("last"), "folder").first()
