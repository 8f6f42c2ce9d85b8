"""End-to-end jobs: each reads a data folder (and parameters) and returns a DataFrame."""
