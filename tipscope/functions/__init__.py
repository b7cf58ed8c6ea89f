"""Column expressions for reading ids, hours, amounts and tip percentages."""
