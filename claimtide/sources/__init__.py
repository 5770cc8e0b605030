"""Data sources and sinks: files, topics, stored tables and scratch space."""
