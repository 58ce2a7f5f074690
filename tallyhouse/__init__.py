"""Point-of-sale reports, customer lifecycle tables and salary disclosure ingestion on Apache Spark."""

__version__ = "0.1.0"
