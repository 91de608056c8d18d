"""Spark SQL expression builders used by the operators."""
