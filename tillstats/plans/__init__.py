"""Batch jobs over sales data, and the staged analysis pipeline that orchestrates them."""
