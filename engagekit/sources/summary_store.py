"""The weekly summary store: three Parquet tables partitioned by ``week_key``
plus an append-only write log.

Layout under the store folder::

    students/week_key=2024_w05/...   events/...   posts/...
    writes/      (summary, week_key, written_at), appended after each write
    purges/      (week_key, purged_at), appended after each purge

Replacing a week is a dynamic partition overwrite, so only the weeks present
in the written DataFrame are touched.  A week that must be replaced by zero
rows (or purged) is written as a single placeholder row whose key is null;
readers skip it.  That keeps every replacement an ordinary Spark overwrite
and never deletes files by hand.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.schemas import SUMMARY_WRITES, WEEK_SCHEMAS

PURGES = "week_key string, purged_at timestamp"
KEY_COLUMN = {"students": "user_id", "events": "target_id", "posts": "target_id"}


class SummaryStore:
    """Weekly student, event and post summaries kept under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---------------------------------------------------------------- reads

    def read(self, name: str) -> DataFrame:
        """Live rows of one summary (placeholders skipped); empty if never written."""
        schema = WEEK_SCHEMAS[name]
        try:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        except Exception as exc:  # the folder does not exist yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)
        return df.where(F.col(KEY_COLUMN[name]).isNotNull()).select(*schema.fieldNames())

    def writes(self) -> DataFrame:
        """The write log."""
        try:
            return self.spark.read.schema(SUMMARY_WRITES).parquet(self.path("writes"))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], SUMMARY_WRITES)

    # ---------------------------------------------------------------- writes

    def _placeholders(self, name: str, weeks: Iterable[str]) -> DataFrame:
        schema = WEEK_SCHEMAS[name]
        rows = [tuple([w] + [None] * (len(schema.fields) - 1)) for w in weeks]
        return self.spark.createDataFrame(rows, schema)

    def replace_weeks(self, name: str, rows: DataFrame, weeks: Iterable[str] | None = None,
                      log: bool = True) -> None:
        """Replace the given weeks of one summary with ``rows``.

        ``weeks`` lists the weeks to replace; a listed week without rows
        becomes a placeholder.  With ``weeks=None`` the weeks are those present
        in ``rows`` (found with one small distinct query).  The write is logged
        afterwards.
        """
        schema = WEEK_SCHEMAS[name]
        data = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if weeks is None:
            weeks = [r[0] for r in data.select("week_key").distinct().collect()]
        weeks = sorted(set(weeks))
        if not weeks:
            return
        out = data.where(F.col("week_key").isin(weeks)).unionByName(self._placeholders(name, weeks))
        # No repartition by week: a week's rows are written by all the tasks
        # that hold them, so one large week never lands on a single task.
        (out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("week_key").parquet(self.path(name)))
        if log:
            self.log_writes(name, weeks)

    def log_writes(self, name: str, weeks: Iterable[str]) -> None:
        """Append one write-log row per week, stamped with the current time."""
        log = self.spark.createDataFrame([(name, w) for w in weeks], "summary string, week_key string")
        log = log.withColumn("written_at", F.current_timestamp())
        log.write.mode("append").parquet(self.path("writes"))

    def seed(self, students: DataFrame, events: DataFrame, posts: DataFrame,
             writes: DataFrame | None = None) -> None:
        """Load existing summaries (and their write log) into an empty store.

        Every loaded week has rows, so the tables are appended as they are.
        """
        for name, df in (("students", students), ("events", events), ("posts", posts)):
            schema = WEEK_SCHEMAS[name]
            rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            rows.write.mode("append").partitionBy("week_key").parquet(self.path(name))
        if writes is not None:
            writes.select("summary", "week_key", "written_at").write.mode("append").parquet(self.path("writes"))

    def purges(self) -> DataFrame:
        """The purge log."""
        try:
            return self.spark.read.schema(PURGES).parquet(self.path("purges"))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], PURGES)

    def purge_weeks(self, weeks: Iterable[str]) -> list[str]:
        """Remove every row of the given weeks from all three summaries, then
        record the purge.  Weeks not written since their last purge are left
        alone; returns the weeks purged now."""
        last_write = self.writes().groupBy("week_key").agg(F.max("written_at").alias("written_at"))
        purged = self.purges().groupBy("week_key").agg(F.max("purged_at").alias("purged_at"))
        done = purged.join(last_write, "week_key", "left").where("written_at is null or written_at < purged_at")
        weeks = sorted(set(weeks) - {r["week_key"] for r in done.collect()})  # one row for each week
        if not weeks:
            return []
        for name in WEEK_SCHEMAS:
            empty = self.spark.createDataFrame([], WEEK_SCHEMAS[name])
            self.replace_weeks(name, empty, weeks, log=False)
        log = self.spark.createDataFrame([(w,) for w in weeks], "week_key string")
        log.withColumn("purged_at", F.current_timestamp()).write.mode("append").parquet(self.path("purges"))
        return weeks
