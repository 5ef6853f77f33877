"""Batch jobs. Each reads and writes the tables of a `Store` and is safe to rerun."""
