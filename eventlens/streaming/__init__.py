"""Structured Streaming forms: restartable counts, topic relays, upserts and rolling files."""
