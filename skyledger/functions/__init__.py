"""Column expressions for JSON parsing, type casting, timestamp arithmetic, labels and geometry."""
