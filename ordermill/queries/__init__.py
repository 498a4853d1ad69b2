"""Predefined queries that run each job and report on a folder of exported tables.

Each public function takes ``(spark, folder)`` and returns a DataFrame. The folder is never
modified: jobs that write tables use a new scratch lake. Where ``some_query`` has a plain SQL
equivalent, it is defined below the function as ``SOME_QUERY_SQL``, in DuckDB's dialect, and the
tests check that both return the same result.
"""
