"""Predefined queries over an exported market database, each a function of ``(spark, data_dir)``.

Queries that run a job use a new warehouse under ``spark.checkpoint.dir``, so the export is never
modified, and return the job's output. The ``.sql`` files alongside the queries contain equivalent
DuckDB statements, which ``afterbell.queries.statements`` loads.
"""
