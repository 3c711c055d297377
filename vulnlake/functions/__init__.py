"""Column expressions shared by the plans: time zones, rounding, text rules."""
