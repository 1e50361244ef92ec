"""tunefair: Spark jobs that turn raw music-catalog data into model-ready tables
and gender-balanced popularity rankings.

Layout:

* ``sources``   — declared-schema readers for the raw tables and stage sinks.
* ``functions`` — column expressions (release year, gender codes, NaN handling).
* ``operators`` — generic DataFrame operators (dedup, nested flattening, joins,
  exact percent rank, top-k and balanced rankings, statistics).
* ``plans``     — the catalog jobs built from those operators; each public job
  takes ``(spark, root)`` where ``root`` holds the input tables.
* ``streaming`` — Structured Streaming versions of the ingest jobs.
"""

__all__ = ["schemas", "session"]
