"""How much the audiences of events overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.config import RECOMMENDED_EVENTS, RELATED_EVENTS
from engagekit.session import stored

LIST_PART = 256  # events of one list that a task pairs with the whole list
BUSY_EVENT = 400  # an event similar to more others is scored once for all students with the same such events


def student_lists(summary: DataFrame) -> DataFrame:
    """Each student with the sorted ids of all events they attended; students without any are left out."""
    pairs = summary.select("user_id", F.explode("attended_event_ids").alias("event")).where("event is not null").distinct()
    return pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("event")).alias("events"))


def attendance_lists(summary: DataFrame) -> DataFrame:
    """Each distinct list of events that students attended (``events``, sorted), with the number of these students.

    ``summary`` holds weekly student summaries; all weeks of a student are taken together.
    """
    return student_lists(summary).groupBy("events").agg(F.count("*").alias("students"))


def shared_attendees(lists: DataFrame, part: int = LIST_PART) -> DataFrame:
    """For every two events with a common attendee, in both directions: target_id, related_id, shared_attendees.

    Students with equal lists are paired once.  A long list is cut into parts, each paired with the
    whole list, so that its pairs are made by many tasks.
    """
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size("events") - 1) / part).cast("int")),
                      lambda i: F.slice("events", i * part + 1, part))
    parts = lists.where(F.size("events") > 1).select("events", "students", F.explode(cut).alias("part"))
    parts = parts.repartition("part", "events")
    pairs = parts.select("events", "students", F.explode("part").alias("target_id")).select(
        "target_id", F.explode("events").alias("related_id"), "students").where("target_id <> related_id")
    return pairs.groupBy("target_id", "related_id").agg(F.sum("students").alias("shared_attendees"))


def with_sizes(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Add to pairs of events how many students attended each (n_target, n_related)."""
    sizes = lists.select(F.explode("events").alias("event"), "students").groupBy("event").agg(F.sum("students").alias("n"))
    for key, size in (("target_id", "n_target"), ("related_id", "n_related")):
        pairs = pairs.join(sizes.select(F.col("event").alias(key), F.col("n").alias(size)), key)
    return pairs


def related_events(summary: DataFrame, most: int = RELATED_EVENTS, part: int = LIST_PART) -> DataFrame:
    """For each event the ``most`` others with the most similar attendees, by Jaccard similarity, then id."""
    lists = attendance_lists(summary)
    pairs = with_sizes(shared_attendees(lists, part), lists)
    either = F.col("n_target") + F.col("n_related") - F.col("shared_attendees")
    pairs = pairs.withColumn("similarity", F.col("shared_attendees") / either)
    order = Window.partitionBy("target_id").orderBy(F.desc("similarity"), "related_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.select("target_id", "rank", "related_id", "shared_attendees", "similarity")


def numbered_events(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``summary`` (user_id, attended_event_ids) with numbers for event ids, and the numbers (event, number), in order of ids."""
    attended = summary.select("user_id", F.explode("attended_event_ids").alias("event")).where("event is not null").distinct()
    numbers = stored(attended.select("event").distinct().orderBy("event").withColumn("number", F.monotonically_increasing_id()), "event-numbers")
    return attended.join(numbers, "event").select("user_id", F.array("number").alias("attended_event_ids")), numbers


def _first(scores: DataFrame, by: str, most: int | Column) -> DataFrame:
    """The ``most`` best events of each ``by`` with their rank."""
    order = Window.partitionBy(by).orderBy(F.desc("score"), "event")
    return scores.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)


def best_events(lists: DataFrame, similar: DataFrame, most: int, busy: int = BUSY_EVENT) -> DataFrame:
    """The ``most`` events with the highest scores for each list of attended events: list, event, score, rank.

    ``lists`` has list and events, ``similar`` the similarity (above 0) of target_id and related_id.
    An event similar to more than ``busy`` others, as one that half of all students attended, would give each
    of its students that many scores.  These are added up once for each set of such events that
    students attended.  A list needs only the best of them, because an event that is not among these and
    resembles none of the list's other events has ``most`` new events before it.
    """
    wide = similar.groupBy("target_id").agg(F.count("*").alias("n")).where(F.col("n") > busy).select("target_id", F.lit(True).alias("wide"))
    past = lists.select("list", F.explode("events").alias("target_id")).join(wide, "target_id", "left")
    sets = past.groupBy("list").agg(F.array_sort(F.collect_list(F.when(F.col("wide"), F.col("target_id")))).alias("crowd"))
    sets = stored(lists.join(sets, "list").select("list", "events", "crowd"), "attendance-crowds")
    crowds = stored(sets.where(F.size("crowd") > 0).groupBy("crowd").agg(F.max(F.size("events") - F.size("crowd")).alias("others"))
                    .withColumn("set", F.monotonically_increasing_id()), "crowds")
    sets = stored(sets.join(crowds.select("crowd", "set"), "crowd", "left"), "attendance-sets")
    shared = stored(crowds.select("set", F.explode("crowd").alias("target_id")).join(similar, "target_id")
                    .groupBy("set", F.col("related_id").alias("event")).agg(F.sum("similarity").alias("base")), "crowd-scores")

    new = shared.join(crowds, "set").where(~F.array_contains("crowd", F.col("event"))).withColumnRenamed("base", "score")
    leading = _first(new, "set", F.col("others") + most).select("set", "event", "score", "rank")
    by_crowd = sets.join(leading, "set").where((F.col("rank") <= F.size("events") - F.size("crowd") + most)
                                               & ~F.array_contains("events", F.col("event"))).select("list", "event", "score")

    others = sets.select("list", "set", F.explode(F.array_except("events", "crowd")).alias("target_id"))
    found = others.join(similar, "target_id").select("list", "set", F.col("related_id").alias("event"), "similarity")
    attended = sets.select("list", "set", F.explode("events").alias("event"), F.lit(None).cast("long").alias("similarity"))
    sums = found.unionByName(attended).repartition("list").groupBy("list", "set", "event").agg(
        F.sum("similarity").alias("part"), F.count("*").alias("n"), F.count("similarity").alias("found")).where("n = found")
    by_others = sums.join(shared, ["set", "event"], "left").select("list", "event", (F.col("part") + F.coalesce("base", F.lit(0))).alias("score"))

    either = _first(by_others, "list", most).drop("rank").unionByName(by_crowd)
    return _first(either.groupBy("list", "event").agg(F.max("score").alias("score")), "list", most)


def recommend_events(summary: DataFrame, current: DataFrame, most: int = RECOMMENDED_EVENTS, part: int = LIST_PART,
                     busy: int = BUSY_EVENT) -> DataFrame:
    """For each student the ``most`` events of ``current`` (target_id) that best fit the events they attended.

    An event's score is the sum of its similarities to all these events, in whole millionths of the
    students who attended either.  Students with equal lists get equal recommendations, so each distinct
    list is scored once; the many students who only attended one big event are one list.
    """
    summary, numbers = numbered_events(summary)
    students = stored(student_lists(summary), "student-lists")
    lists = students.groupBy("events").agg(F.count("*").alias("students"))
    lists = stored(lists.withColumn("list", F.monotonically_increasing_id()), "attendance-lists")
    wanted = numbers.join(current.select(F.col("target_id").alias("event")), "event", "left_semi").select(F.col("number").alias("related_id"))
    pairs = with_sizes(shared_attendees(lists, part).join(wanted, "related_id", "left_semi"), lists)
    similarity = F.expr("shared_attendees * 1000000 div (n_target + n_related - shared_attendees)")
    similar = stored(pairs.select("target_id", "related_id", similarity.alias("similarity")).where("similarity > 0"), "similar-events")
    best = best_events(lists, similar, most, busy).withColumnRenamed("event", "number").join(numbers, "number")
    return students.join(best.join(lists, "list"), "events").select("user_id", "rank", F.col("event").alias("event_id"), "score")
