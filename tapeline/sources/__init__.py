"""Data sources and sinks: Parquet folders, Kafka, JDBC databases and stream stores."""
