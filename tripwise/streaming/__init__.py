"""Structured Streaming jobs: stateful last-view lookup, ingest, responses and cards."""
