"""Structured Streaming jobs for raw-zone delivery and incrementally updated tables."""
