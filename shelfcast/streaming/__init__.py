"""Structured Streaming jobs for the sales change feed and incoming CSV uploads."""
