"""Mixing document sources to target weights without sorting the documents.

Every document has a fixed pseudo-random number.  For each source a histogram of
words over these numbers shows where its budget runs out; only the bucket on that
boundary is split further, until a threshold is found.  A document is taken if its
number lies below the threshold, so a larger budget keeps what a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from engagekit.llm.storage import stored
from engagekit.llm.words import AS_WRITTEN, split_words, with_text_columns

LEVEL_BITS = 10   # each histogram has 1,024 buckets for a source
LEVELS = 4        # thresholds are numbers of 40 bits
MOST_REPEATS = 3


def with_sizes(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``size``, the number of words of the whole text (null text: 0)."""
    return with_text_columns(docs, text, [StructField("size", LongType())],
                             lambda texts: [split_words(texts, AS_WRITTEN).per_text()], keep)


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights 1 to ``cycle``, repeating."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def targets(sources: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Share all words among the sources by weight.

    ``sources`` has source, source_size and weight, one row for each source.  No
    target exceeds ``most_repeats`` times its source; what is left over goes to
    the other sources by weight.  The level that the uncapped targets reach is the
    largest of those found by capping the sources one after another, in the order
    in which they fill up.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    fills = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    levelled = sources.withColumn("level", left / F.sum("weight").over(after))
    level = F.max("level").over(everything)
    return levelled.select("source", "source_size", F.least(cap, level * F.col("weight")).alias("target"))


def _number(doc_id: str, seed: int) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - LEVELS * LEVEL_BITS)


def plan_mix(sizes: DataFrame, weights: DataFrame | None = None, doc_id: str = "doc_id", source: str = "source",
             most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Decide how much of each source to take.

    ``sizes`` has the id, the source and the size in words of every document;
    ``weights`` has source and weight (default: 1, 2, 3, repeating).  Returns one row
    for each source: source_size, target, ``rounds`` (how often every document is
    taken) and ``threshold`` (documents below it are taken once more).  The words
    taken differ from the target by at most half of one document, the one on the
    boundary.
    """
    numbered = sizes.select(F.col(source).alias("source"), "size", _number(doc_id, seed).alias("number"))
    totals = stored(numbered.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    weights = repeating_weights(totals) if weights is None else weights
    weighted = totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source"))).select(
        "t.source", "source_size", "weight")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets(weighted, most_repeats).withColumn("rounds", rounds).select(
        "*", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("threshold"))
    for level in range(LEVELS):
        plan = stored(_refined(numbered, plan, (LEVELS - 1 - level) * LEVEL_BITS), "thresholds")
    return plan.drop("budget")


def _refined(numbered: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Move each source's threshold to the bucket of ``2 ** shift`` numbers in which its budget ends.

    After the last level that bucket is a single number; its documents are taken if
    that brings the total nearer to the budget.
    """
    open_bucket = F.shiftright(F.col("number"), shift + LEVEL_BITS) == F.shiftright(F.col("threshold"), shift + LEVEL_BITS)
    own = plan.select(F.col("source").alias("planned"), "threshold", "budget")
    buckets = (numbered.join(own, F.col("source").eqNullSafe(F.col("planned")) & open_bucket)
               .groupBy("source", F.shiftright("number", shift).alias("bucket"), "budget").agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    fits = F.col("upto") <= F.col("budget")
    if shift == 0:
        fits = F.col("upto") - F.col("words") / 2 <= F.col("budget")
    ends = (buckets.withColumn("upto", upto).groupBy("source")
            .agg(F.min(F.when(~fits, F.struct("bucket", (F.col("upto") - F.col("words")).alias("spent")))).alias("end"),
                 F.max("bucket").alias("last"), F.max("upto").alias("all")))
    ends = ends.select(F.col("source").alias("planned"),
                       F.shiftleft(F.coalesce("end.bucket", F.col("last") + 1), shift).alias("moved"),
                       F.coalesce("end.spent", "all").alias("spent"))
    return (plan.join(ends, F.col("source").eqNullSafe(F.col("planned")), "left")
            .withColumn("budget", F.col("budget") - F.coalesce("spent", F.lit(0)))
            .withColumn("threshold", F.coalesce("moved", "threshold")).select(plan.columns))


def apply_mix(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source",
              seed: int = 0) -> DataFrame:
    """Add source_size, target and ``copies``, how often the mix takes each document.

    Columns of these names are replaced.  The plan has one row for each source, so
    Spark can send it to every task while it is small.
    """
    own = plan.select(F.col("source").alias("_source"), "source_size", "target",
                      F.col("rounds").alias("_rounds"), F.col("threshold").alias("_threshold"))
    extra = (_number(doc_id, seed) < F.col("_threshold")).cast("long")
    kept = docs.drop("source_size", "target", "copies")
    return kept.join(own, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "copies", F.col("_rounds") + extra).drop("_source", "_rounds", "_threshold")
