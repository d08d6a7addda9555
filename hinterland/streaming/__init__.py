"""Structured Streaming jobs: sites and census rows arriving over time."""
