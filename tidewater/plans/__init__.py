"""Jobs and reports over the source, lake and scheduler tables.

Each public job takes ``(spark, tables_dir)`` plus keyword parameters with documented defaults and
returns a DataFrame. Where a job's result can be stated in SQL, the SQL sits beside it as a
module constant and is used by the tests as an independent statement of the result.
"""
