"""Incremental versions of the feedback jobs on Structured Streaming."""
