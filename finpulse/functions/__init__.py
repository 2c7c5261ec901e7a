"""Column expressions: scalar helpers and business rules."""
