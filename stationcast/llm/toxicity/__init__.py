"""Toxicity scoring with k-nearest neighbours over labelled examples."""
