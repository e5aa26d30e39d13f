"""Exact analytics on films, genres, studios and raters, with each film counted once."""
