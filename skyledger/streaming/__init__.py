"""Structured Streaming jobs that incrementally update the bronze and silver layers and a few live tables."""
