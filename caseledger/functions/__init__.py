"""Column expressions shared by the operators: rounding, time and JSON helpers."""
