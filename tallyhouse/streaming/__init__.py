"""Structured Streaming building blocks. Late data is always accepted, so no watermarks are set."""
