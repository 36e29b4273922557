"""Table locations and readers: Parquet tables, strict delivery reads, JDBC, order-line sales."""
