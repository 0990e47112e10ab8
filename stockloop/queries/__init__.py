"""Built-in reports: functions that take a SparkSession and a data directory and return a DataFrame.

Job-based reports run the job in a new folder under ``spark.checkpoint.dir``. Monetary values are
computed as decimals and returned as doubles. A report's ``<NAME>_SQL`` constant, where present, is
the equivalent DuckDB query, excluding generated IDs; the tests validate the report against it.
"""
