"""Readers and writers: the transaction file, Parquet folders, JDBC, topics and the serving store."""
