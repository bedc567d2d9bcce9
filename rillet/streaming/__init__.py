"""Structured Streaming jobs: every job checkpoints and resumes after a stop."""
