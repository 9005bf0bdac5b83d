"""Readers for the sales tables, delimited exports and store uploads."""
