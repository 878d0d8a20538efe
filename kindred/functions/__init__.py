"""Column expressions: the rating scale, rounding, text fields and UTC dates."""
