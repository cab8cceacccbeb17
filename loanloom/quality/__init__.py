"""Data quality: mart tests, input validation and audits, and data repairs."""
