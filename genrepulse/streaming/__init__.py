"""Structured Streaming sources, queries and sinks."""
