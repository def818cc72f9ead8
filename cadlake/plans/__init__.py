"""End-to-end enrichment plans composed from the operators."""
