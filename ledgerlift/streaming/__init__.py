"""Restart-safe Structured Streaming jobs over a feed of change batches."""
