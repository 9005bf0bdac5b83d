"""Structured Streaming jobs that consume the till feed and the store uploads."""
