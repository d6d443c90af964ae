"""Named queries: functions that take a SparkSession and a capture directory and return a DataFrame.

A query that runs a job does so in a fresh `Workspace` and returns rows read back from the job's
tables. The `sql` directory holds DuckDB SQL equivalents of most queries, for cross-checking.
"""
