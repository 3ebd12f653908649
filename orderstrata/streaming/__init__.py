"""Structured Streaming jobs that incrementally update the stored layers and resume after a restart."""
