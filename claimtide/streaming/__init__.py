"""Structured Streaming jobs that update tables as messages and files arrive."""
