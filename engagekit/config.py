"""Parameters shared by the whole engine.

Everything a deployment may want to change (weights, type lists, windows,
report sizes) is an ordinary module constant and is passed down as a function
argument, so no operator hard-codes a value.
"""

from __future__ import annotations

# Default run instant: 2024-01-31 00:00 UTC, in epoch seconds.
DEFAULT_AS_OF = 1706659200

# Timestamps above this value are epoch milliseconds, at or below it seconds.
MILLIS_THRESHOLD = 100_000_000_000

SECONDS_PER_DAY = 86_400

# Trailing window of the weekly metrics, look-back of the segment scan, number
# of complete weeks kept active by retention.
METRIC_DAYS = 7
LOOKBACK_DAYS = 14
KEEP_WEEKS = 4

# Score weights: a QR check-in at an event, a started post, a like.
WEIGHT_ATTEND = 15
WEIGHT_POST = 5
WEIGHT_LIKE = 1

# Year shown when a student never reported one.
UNKNOWN_YEAR = "Alumni"

# Activity types that feed the counters.
ATTEND_TYPE = "qr_scan_success"
POST_TYPE = "create_post_start"
LIKE_TYPE = "like"
EVENT_VIEW_TYPE = "view_event"
RSVP_TYPE = "rsvp_success"
RSVP_CANCEL_TYPE = "rsvp_cancel"
POST_VIEW_TYPE = "view_post"
COMMENT_VIEW_TYPE = "view_comments"
SESSION_END_TYPE = "session_end"
PROFILE_TYPE = "profile_press"

EVENT_METRIC_TYPES = (EVENT_VIEW_TYPE, RSVP_TYPE, ATTEND_TYPE)
POST_METRIC_TYPES = (POST_VIEW_TYPE, LIKE_TYPE, COMMENT_VIEW_TYPE)

# The 19 known activity types by category, matched as exact text; anything
# else is routed to "other".
CATEGORY_TYPES = {
    "posts": ("view_post", "view_comments", "like", "unlike", "delete_post",
              "create_post_start", "create_post_cancel"),
    "events": ("view_event", "rsvp_click", "rsvp_success", "rsvp_cancel",
               "share_event", "qr_scan_success"),
    "feed_ui": ("pull_to_refresh", "scroll_depth", "check_rank", "profile_press"),
    "sessions": ("session_start", "session_end"),
}
OTHER_CATEGORY = "other"

# Report sizes: top students, events and posts of the monthly sections.
TOP_STUDENTS = 25
TOP_EVENTS = 12
TOP_POSTS = 15

# Enrichment: post snippets keep 40 characters before an ellipsis; ids are
# shortened to 8 characters in fallback labels.
SNIPPET_CHARS = 40
SHORT_ID_CHARS = 8
UNKNOWN_EVENT_NAME = "Unknown Event"
UNKNOWN_POST_SNIPPET = "Post"

# Executive summary cells: longer than 26 characters keeps 23 plus "...".
CELL_MAX_CHARS = 26
CELL_KEEP_CHARS = 23
MISSING_CELL = "N/A"

# Summary table names as written to the summary write log.
SUMMARY_NAMES = ("students", "events", "posts")

# Trailing weekly snapshots are replayed from this daily run on.
TRAILING_FIRST_RUN = 1704672000  # 2024-01-08 00:00 UTC

# A visit ends after half an hour of silence.
VISIT_GAP = 1800

# Related events listed for each event.
RELATED_EVENTS = 10

# Events recommended to each student.
RECOMMENDED_EVENTS = 10
