"""Batch jobs that load, rewrite or export stored tables."""
