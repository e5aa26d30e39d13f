"""Reports, audits, models and streaming jobs for a film catalog and its ratings, built on Apache Spark."""

__version__ = "0.1.0"
