"""Column expressions shared by the operators: durations, formats, codes, search."""
