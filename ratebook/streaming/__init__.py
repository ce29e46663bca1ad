"""Incremental jobs over a landing folder of payment files (Structured Streaming)."""
