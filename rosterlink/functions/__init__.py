"""Column expressions: text, dates, name tokens and match scores."""
