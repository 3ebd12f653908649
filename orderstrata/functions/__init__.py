"""Column expressions for business rules, timestamps, exact decimal arithmetic and JSON records."""
