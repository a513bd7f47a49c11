"""Readers and parsers for the database's tables and exports."""
