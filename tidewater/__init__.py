"""tidewater: snapshot pipelines, table validation and scheduler-history analytics on Spark.

The package copies relational tables into a date-partitioned NDJSON lake, publishes them as
replaceable Parquet tables, checks declared rules across whole tables, backfills and purges by
date, and turns task-event history into alerts, capacity figures and reports. Every job is a
plain function over DataFrames; paths, clocks and zones are arguments.
"""

__all__ = ["config"]
