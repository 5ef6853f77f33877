"""Deduplication of near-duplicate texts, near-duplicate vectors and repeated passages."""
