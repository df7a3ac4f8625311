"""Column expressions: dates and times, validity checks and deterministic draws."""
