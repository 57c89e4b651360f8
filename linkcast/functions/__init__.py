"""Column expressions for vertex pairs, link measures and event validation."""
