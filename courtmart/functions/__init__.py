"""Column expressions for text parsing, season labels, names, exact arithmetic and timestamps."""
