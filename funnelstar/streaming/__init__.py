"""Structured Streaming jobs over the mirrored stage-event feed."""
