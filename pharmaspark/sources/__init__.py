"""Readers of the input tables and text files, and table writers."""
