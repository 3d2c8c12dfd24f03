"""Structured Streaming versions of the ingest and the windowed metrics.

Streams read files as they arrive, keep their progress and aggregation state
in a checkpoint folder, and write every micro-batch to a sink keyed by the
batch id, so a batch replayed after a failure replaces its own output.
"""
