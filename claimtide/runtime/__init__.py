"""Generic Spark runtime utilities: session setup, shared scratch space, file listing and concurrency."""
