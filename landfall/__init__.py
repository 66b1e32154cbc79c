"""landfall: config-driven, incremental CSV ingestion on Apache Spark.

A *source* is a JSON document that names a landing location (bucket and
prefix), the CSV column order, a typed schema and a set of target tables.
landfall selects the files that arrived in a schedule interval, binds their
fields by position, validates every line, and then either appends the batch
idempotently (replacing any earlier rows of the same batch) or deduplicates
it by key and upserts it into a keyed table. The same DataFrame operators run
as batch jobs, as set-based backfills and replays, and under Structured
Streaming.
"""

__version__ = "0.1.0"
