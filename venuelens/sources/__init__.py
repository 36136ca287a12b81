"""Readers for the stored tables and parsers for landed service responses."""
