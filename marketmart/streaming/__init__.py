"""Structured Streaming jobs that keep the facts up to date from landed feeds."""
