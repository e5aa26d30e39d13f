"""Skew-resistant relational operators that keep partitions balanced in the presence of hot keys."""
