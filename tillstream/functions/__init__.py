"""Column expressions for time arithmetic, field parsing and visitor ID hashing."""
