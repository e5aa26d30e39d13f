"""Approximate aggregations using mergeable sketches, for inputs too large to track every key."""
