"""Column expressions: dates, text parsing, betting arithmetic and probabilities."""
