"""Structured Streaming jobs. Each consumes a stream and can resume from its checkpoint."""
