"""End-to-end jobs: each reads stored tables below a folder and returns a DataFrame."""
