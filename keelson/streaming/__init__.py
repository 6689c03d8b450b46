"""Structured Streaming jobs: windowed counts, metric upserts and alerts."""
