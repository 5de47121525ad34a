"""Incremental maintenance of the clean box score with Structured Streaming."""
