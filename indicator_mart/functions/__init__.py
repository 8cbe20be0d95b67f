"""Column expressions for labels, months and numbers."""
