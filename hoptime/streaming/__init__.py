"""Structured Streaming jobs: the per-vehicle tracker kept in streaming state."""
