"""Structured Streaming jobs that keep tables up to date, accept arbitrarily late data and resume from checkpoints."""
