"""Structured Streaming jobs, sinks and stateful processors."""
