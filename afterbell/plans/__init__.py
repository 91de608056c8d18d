"""Batch jobs that read and write a warehouse. Every job is idempotent."""
