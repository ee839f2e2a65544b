"""eventflow: event-stream analytics as Spark DataFrame jobs.

The package turns keyed event logs (shop behaviour, sensor readings, app
marketing events, ad clicks, payments and receipts, control lines, logins,
text lines and raw message feeds) into running aggregates, windowed counts,
watermark and late-data reports, alerts, reconciliations and sink writes.

Layout:

* ``sources``   -- table loaders and the raw-feed parser.
* ``functions`` -- column expressions (tokens, epoch time, JSON messages).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- the named jobs: ``job(spark, root) -> DataFrame``.
* ``streaming`` -- Structured Streaming forms of the jobs.
* ``sinks``     -- writers for topics, key-value stores, indexes and SQL.
"""

__version__ = "0.1.0"
