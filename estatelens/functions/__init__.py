"""Column expressions shared by the operators: rounding, time cut-offs, text rules."""
