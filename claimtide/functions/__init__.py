"""Column expressions for claim timestamps, exact monetary arithmetic, and the JSON and CSV wire formats."""
