"""Published report sections.

Each run writes every section as JSON lines (nulls kept as ``null``) under
``<root>/<section>/run_date=<D>/attempt=<id>/`` and then appends one index row
per section to ``<root>/_published``.  A publication is complete when the index
lists all of its sections.  Readers take the latest complete attempt, so a run
that failed half-way is never read, and running a date again overwrites nothing.  A later
date can publish the same sections again by an index entry that names their folder.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

INDEX = "_published"
# ``stored_on`` is the run date whose folder holds the section; null means the entry's own.
INDEX_SCHEMA = "run_date string, attempt string, section string, rows long, schema string, stored_on string"


# What Spark reports for a missing file and for text that is not what was written.  Anything else, such
# as a lost executor or a storage timeout, may pass and is not taken for damage.
DAMAGE = ("PATH_NOT_FOUND", "FILE_NOT_EXIST", "MALFORMED_RECORD_IN_PARSING", "CANNOT_READ_FILE_FOOTER",
          "ChecksumException", "is not a Parquet file")


def is_damage(error: Exception) -> bool:
    """Whether an error of a read means that the data itself is missing or damaged."""
    return any(condition in str(error) for condition in DAMAGE)


def _folder(root: str, section: str, run_date: str, attempt: str) -> str:
    return f"{root}/{section}/run_date={run_date}/attempt={attempt}"


def publish(spark: SparkSession, sections: dict[str, DataFrame], root: str, run_date: str) -> DataFrame:
    """Write the sections of one run, then index them; returns the index rows."""
    root, attempt, entries = root.rstrip("/"), uuid.uuid4().hex, []
    for name, df in sections.items():
        written = Observation()
        (df.observe(written, F.count(F.lit(1)).alias("rows")).write.option("ignoreNullFields", "false")
           .json(_folder(root, name, run_date, attempt)))
        entries.append((run_date, attempt, name, written.get["rows"], json.dumps(df.schema.jsonValue()), run_date))
    index = spark.createDataFrame(entries, INDEX_SCHEMA).withColumn("published_at", F.current_timestamp())
    index.coalesce(1).write.mode("append").parquet(f"{root}/{INDEX}")  # one file: all sections or none
    return index.select("run_date", "section", "rows", "published_at")


def _index(spark: SparkSession, root: str) -> DataFrame:
    """All index rows; none before the first publication."""
    schema = f"{INDEX_SCHEMA}, published_at timestamp"
    try:
        return spark.read.schema(schema).parquet(f"{root}/{INDEX}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def carry(spark: SparkSession, root: str, sections: list[str], source: str, run_dates: list[str]) -> None:
    """Publish the stored sections of the run date ``source`` again under later dates, without copying them."""
    root = root.rstrip("/")
    found = _latest(spark, root, sections, source)
    entries = _index(spark, root).where((F.col("attempt") == found["attempt"]) & (F.col("run_date") == source)
                                        & F.col("section").isin(sections))
    days = F.explode(F.lit(run_dates)).alias("run_date")
    again = entries.withColumn("stored_on", F.coalesce("stored_on", "run_date")).drop("run_date", "published_at")
    again = again.select(days, *again.columns, F.current_timestamp().alias("published_at"))
    again.coalesce(1).write.mode("append").parquet(f"{root}/{INDEX}")  # one file: all dates or none


def published(spark: SparkSession, root: str) -> DataFrame:
    """The sections of the latest publication of each run date: run_date, section, rows and stored_on."""
    index = _index(spark, root.rstrip("/"))
    newest = F.max_by(F.struct("rows", F.coalesce("stored_on", "run_date").alias("stored_on")), F.struct("published_at", "attempt"))
    return index.groupBy("run_date", "section").agg(newest.alias("latest")).select("run_date", "section", "latest.*")


def _latest(spark: SparkSession, root: str, sections: list[str], run_date: str | None = None,
            before: str | None = None) -> Row | None:
    """Date, attempt and schemas of the newest complete publication, if there is one."""
    index = _index(spark, root)
    if run_date is not None:
        index = index.where(F.col("run_date") == run_date)
    if before is not None:
        index = index.where(F.col("run_date") < before)
    attempts = index.where(F.col("section").isin(sections)).groupBy("run_date", "attempt").agg(
        F.max("published_at").alias("at"), F.map_from_entries(F.collect_list(F.struct("section", "schema"))).alias("schemas"),
        F.max(F.coalesce("stored_on", "run_date")).alias("stored_on"))
    complete = attempts.where(F.size("schemas") == len(sections))
    return complete.orderBy(F.desc("run_date"), F.desc("at"), "attempt").first()


def latest_run(spark: SparkSession, root: str, sections: list[str], before: str | None = None) -> str | None:
    """The newest run date whose index lists every wanted section; with
    ``before``, the newest one earlier than that date."""
    found = _latest(spark, root.rstrip("/"), sections, before=before)
    return found and found["run_date"]


def read_sections(spark: SparkSession, root: str, sections: list[str],
                  run_date: str | None = None, before: str | None = None) -> dict[str, DataFrame] | None:
    """Sections of the latest complete publication (or of ``run_date``, or
    the latest one earlier than ``before``).

    A section that cannot be read counts as empty.  Returns None when nothing
    complete has been published.  A run that carries sections forward reads
    them with ``before`` set to its own date, so running the same date again
    gives the same output.
    """
    root = root.rstrip("/")
    found = _latest(spark, root, sections, run_date, before)
    if found is None:
        return None
    out = {}
    for name in sections:
        schema = T.StructType.fromJson(json.loads(found["schemas"][name]))
        try:
            df = spark.read.schema(schema).option("mode", "FAILFAST").json(
                _folder(root, name, found["stored_on"], found["attempt"]))
            df.write.format("noop").mode("overwrite").save()  # parses every row
        except Exception as exc:
            if not is_damage(exc):
                raise
            log.warning("section %s of %s is unreadable, counted as empty: %s", name, found["run_date"], exc)
            df = spark.createDataFrame([], schema)
        out[name] = df
    return out
