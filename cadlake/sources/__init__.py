"""Scans of the landed tables and parsers of stored registry answers and pages."""
