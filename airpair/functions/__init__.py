"""Column expressions: time parsing and windows, measures, levels, rounding, JSON, statistics."""
