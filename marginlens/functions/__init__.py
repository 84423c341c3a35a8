"""Reusable column expressions, join helpers and SQL functions."""
