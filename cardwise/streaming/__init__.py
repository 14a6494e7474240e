"""Structured Streaming jobs that score transactions and scoring requests."""
