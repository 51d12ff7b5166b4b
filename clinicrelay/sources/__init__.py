"""Parquet and Kafka sources and sinks for messages and tables."""
