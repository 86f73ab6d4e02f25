"""Column-level functions: derived attributes, CSV field parsing and typed casts."""
