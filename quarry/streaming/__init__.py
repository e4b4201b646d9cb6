"""Incremental and stateful jobs on Structured Streaming."""
