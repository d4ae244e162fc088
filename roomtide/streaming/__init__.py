"""Structured Streaming jobs that incrementally update persisted tables as feed data arrives."""
