"""Who said they would come to an event, and who came."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.config import ATTEND_TYPE, RSVP_CANCEL_TYPE, RSVP_TYPE
from engagekit.functions.timecols import epoch_seconds, utc_timestamp


def guest_list(activity: DataFrame) -> DataFrame:
    """One row per event and student with an RSVP, a cancellation or a check-in.

    ``rsvp`` is going, cancelled or none after the latest change; ``checked_in_at`` is the first check-in.
    Both are a maximum or minimum, so repeated rows and row order change nothing and each task
    sends one row per guest.
    """
    kind, seconds = F.col("event_type"), epoch_seconds("server_timestamp")
    rows = activity.where(kind.isin(RSVP_TYPE, RSVP_CANCEL_TYPE, ATTEND_TYPE) & F.col("server_timestamp").isNotNull()
                          & F.col("target_id").isNotNull() & F.col("user_id").isNotNull())
    change = F.when(kind != ATTEND_TYPE, F.struct(seconds, "source_file", "seq", (kind == RSVP_TYPE).alias("going")))
    guests = rows.groupBy("target_id", "user_id").agg(F.max(change)["going"].alias("going"),
                                                      F.min(F.when(kind == ATTEND_TYPE, seconds)).alias("first"))
    rsvp = F.when(F.col("going"), "going").when(~F.col("going"), "cancelled").otherwise("none")
    return guests.select("target_id", "user_id", rsvp.alias("rsvp"), utc_timestamp("first").alias("checked_in_at"))
