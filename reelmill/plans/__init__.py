"""End-to-end batch jobs that read inputs and write results."""
