"""Column expressions for names, timestamps, text parsing and geometry."""
