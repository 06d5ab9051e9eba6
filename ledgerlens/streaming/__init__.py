"""Structured Streaming jobs over the transaction and triage feeds."""
