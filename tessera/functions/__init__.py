"""Column expressions shared by the analyses (text matching, binning, rounding, formatting)."""
