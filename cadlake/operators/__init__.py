"""Operators over whole tables: cleaning, deduplication, lookups, location
validation, branch expansion, roll-ups and statistics."""
