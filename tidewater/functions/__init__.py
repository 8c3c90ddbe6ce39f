"""Column expressions built from Spark's native functions: time zones, text, JSON lines, alerts."""
