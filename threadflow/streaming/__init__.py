"""Structured Streaming jobs. Each checkpoints its progress and tolerates micro-batch retries."""
