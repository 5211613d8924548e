"""Structured Streaming jobs: lake and topic sinks, archives, stateful operators."""
