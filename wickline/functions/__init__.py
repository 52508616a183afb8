"""Column expressions for bar labels, price validation and typed JSON access."""
