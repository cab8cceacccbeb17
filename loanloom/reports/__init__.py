"""Read-only reports on default risk, exposure and payment behavior. Each returns a DataFrame."""
