"""Reading, validating and storing tables."""
