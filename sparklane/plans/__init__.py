"""Ready-made queries over a folder of archived tables. Each takes a session and that folder and returns a DataFrame.

A query that stands for a job runs the job, with its output in the shared folder, and returns what it wrote. Beside
each domain's queries, a `_sql` module states the expected results in DuckDB's SQL.
"""
