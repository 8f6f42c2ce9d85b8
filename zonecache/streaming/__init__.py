"""Structured Streaming jobs: metric envelopes, live statistics, expiry labels and request serving."""
