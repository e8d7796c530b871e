"""Data quality checks for the models, and audits for diagnosing check failures."""
