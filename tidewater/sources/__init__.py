"""Readers and writers: relational sources, the NDJSON lake, staged lake objects, the warehouse."""
