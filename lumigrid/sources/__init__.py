"""Readers for the measurement tables and the raw instrument files."""
