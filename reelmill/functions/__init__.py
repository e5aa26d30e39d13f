"""Column expressions for parsing unvalidated input strings. None of them raises on bad data."""
