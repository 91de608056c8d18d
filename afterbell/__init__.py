"""End-of-day equity loading, indicators and data checks on Apache Spark."""

__version__ = "0.1.0"
