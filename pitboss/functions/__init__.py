"""Column expressions: money, theo, rounding and business rules."""
