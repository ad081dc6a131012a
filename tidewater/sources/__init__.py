"""Readers and writers: source tables, lake zones and landed files."""
