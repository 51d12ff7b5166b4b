"""Generic, skew-tolerant Spark algorithms, independent of the message format."""
