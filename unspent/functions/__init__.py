"""Column expressions: exact arithmetic, dates, and the formulas for breakage and revenue."""
