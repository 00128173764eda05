"""Column expressions: dates, durations, ratios and point geometry."""
