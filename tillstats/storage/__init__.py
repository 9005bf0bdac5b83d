"""Scratch tables, result folders and incrementally maintained tables, on any Hadoop file system."""
