"""Structured Streaming versions of the ingest jobs.

Each job reads a response table as a stream of arriving files, keeps its
progress in a checkpoint under the run folder, and writes to exactly-once
sinks, so stopping and restarting with the same folder neither loses nor
repeats rows.
"""
