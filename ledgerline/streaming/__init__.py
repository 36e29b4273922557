"""Structured Streaming versions of the load, summary, dedupe and publish steps."""
