"""Structured Streaming jobs: live sentiment figures, daily volumes, statement upserts."""
