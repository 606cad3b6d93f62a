"""Column expressions: time arithmetic, hazard rules and payload paths."""
