"""The five standard reports, their intermediate tables and their variants."""
