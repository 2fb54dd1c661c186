"""The platform's jobs, one module per domain. Each job returns a DataFrame."""
