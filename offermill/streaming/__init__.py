"""Structured Streaming sources, transformations and sinks for live offers."""
