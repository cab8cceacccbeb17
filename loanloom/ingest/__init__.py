"""Ingest raw input into the six warehouse tables: cleaning, validation, loading and corrections."""
