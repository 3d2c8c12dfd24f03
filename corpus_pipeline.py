"""The corpus pipeline: from raw documents to a deduplicated, clean and mixed corpus.

Each stage takes the documents that the stage before it kept and returns documents
with the same columns; the last one also says which copy of a document a row is.
Every stage is written to the session's shared folder before the next one reads it.

Stages decide row by row: null and repeated ids are no reason to keep or to drop a document, and rows
that are equal in all columns count as copies, of which one stays.  A null text is an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import benchmarks, language, lines, mixing, simhash
from engagekit.llm.storage import stored
from engagekit.session import read_table

LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those for which no language is more likely than not."""
    found = language.with_language(docs, language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that resemble earlier ones, and documents of which nothing is left."""
    cleaned = lines.without_repeated_lines(docs)
    return cleaned.where(F.length(F.trim("text")) > 0).withColumn("n_chars", F.length("text").cast("long"))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, stored so that it stays the same."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies."""
    rows = numbered(docs)
    copies = simhash.near_duplicates(rows, doc_id="_row").where("_row <> component_id").select("_row")
    return rows.join(stored(copies, "near-copies"), "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark items cover a twentieth or more."""
    rows = numbered(docs)
    found = benchmarks.find_items(rows, read_table(spark, sf_dir, "benchmark"), keep=["_row"])
    dropped = stored(found.where(benchmarks.contaminated()).select("_row"), "contaminated")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    sizes = stored(mixing.with_sizes(docs, keep=["doc_id", "source"]), "sizes")
    mixed = mixing.apply_mix(docs, mixing.plan_mix(sizes)).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "documents")
    return docs
