"""Weather history tables, a star schema and destination analytics on Apache Spark."""

__version__ = "0.1.0"
