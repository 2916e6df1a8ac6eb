"""Structured Streaming jobs: live presence and live counts."""
