"""Structured Streaming jobs that survive stops and restarts."""
