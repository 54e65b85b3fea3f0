"""Structured Streaming versions of the daily validation."""
