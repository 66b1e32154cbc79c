"""Readers: the delivered-row tables, the landing inventory and landing CSV files."""
