"""Continuous jobs on Structured Streaming: alerts, task state, backlog windows, merges, ingest."""
