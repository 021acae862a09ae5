"""Structured Streaming jobs that keep serving tables current as landings arrive."""
