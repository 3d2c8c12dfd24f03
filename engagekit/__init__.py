"""engagekit: engagement analytics for campus activity logs on Apache Spark.

The package turns NDJSON activity logs into weekly and multi-week engagement
tables (student leaderboards, event turnout, post engagement), attaches display
names from dimension tables and publishes ranked report sections.  Every step is
a DataFrame transformation, so Catalyst plans it and the work scales with the
cluster rather than with one process.
"""

__version__ = "0.1.0"
