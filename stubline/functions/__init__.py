"""Column expressions for text matching, dates, times of day and deterministic random values."""
