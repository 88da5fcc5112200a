"""Readers with declared schemas and the cleaning rules of each input table."""
