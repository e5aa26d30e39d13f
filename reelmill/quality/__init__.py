"""Data quality audits for the inputs that the reports depend on."""
