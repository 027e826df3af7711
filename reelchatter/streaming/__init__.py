"""Structured Streaming jobs that incrementally update the store and its statistics as files land."""
