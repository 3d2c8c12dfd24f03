"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: logs are parsed against these schemas, and empty inputs
become empty DataFrames with the full schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTIVITY = T.StructType([
    T.StructField("server_timestamp", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("metric_value", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("college_year", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("seq", T.LongType()),
])
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]

LOG_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEGMENT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

# Envelope of one NDJSON line.  The payload is text: a JSON string value is kept as
# is and an embedded object comes back as its JSON text.
ENVELOPE_DDL = "timestamp variant, payload string, client variant"
# Payload fields: e type, id target, t integer metric, u user, yr year.
PAYLOAD_DDL = "e variant, id variant, t variant, u variant, yr variant"

WEEK_STUDENTS = T.StructType([
    T.StructField("week_key", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("college_year", T.StringType()),
    T.StructField("attended_event_ids", T.ArrayType(T.StringType())),
    T.StructField("post_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
])
WEEK_EVENTS = T.StructType([
    T.StructField("week_key", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("total_rsvps", T.LongType()),
    T.StructField("attendee_user_ids", T.ArrayType(T.StringType())),
])
WEEK_POSTS = T.StructType([
    T.StructField("week_key", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comment_views", T.LongType()),
])
WEEK_SCHEMAS = {"students": WEEK_STUDENTS, "events": WEEK_EVENTS, "posts": WEEK_POSTS}

SUMMARY_WRITES = T.StructType([
    T.StructField("summary", T.StringType()),
    T.StructField("week_key", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])
EVENTS_DIM = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
POSTS_DIM = T.StructType([T.StructField("id", T.StringType()), T.StructField("content", T.StringType())])

REJECTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
