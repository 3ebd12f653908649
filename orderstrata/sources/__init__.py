"""Data sources and sinks: input tables, logs, keyed tables, databases and message brokers."""
