"""logweave: keyed event logs and change streams on Apache Spark.

The library turns keyed logs (key, value, topic, partition, offset, timestamp)
and relational telemetry tables into Spark DataFrame jobs: tokenizing and
counting text, filtering and re-keying records, latest-value tables with
tombstones, change-envelope handling, incremental ingestion, upsert sinks and
time-bounded stream joins.  Every operator is a ``DataFrame -> DataFrame``
function, so the same code serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
