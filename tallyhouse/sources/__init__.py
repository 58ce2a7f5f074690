"""Data sources and sinks: declared schemas, Parquet, JDBC and paginated JSON APIs."""
