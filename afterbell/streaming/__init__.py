"""Structured Streaming jobs that keep warehouse tables up to date.

Rows can arrive weeks late and corrections months late. None may be dropped, so no job uses a
watermark. Per-bar state would grow without bound in a state store, so it is kept in tables
partitioned by date or stock, and each micro-batch touches only the partitions it needs. Spark
replays the last micro-batch after a failure, so every batch handler is idempotent.
"""
