"""Shared utilities: array kernels, Arrow helpers, skew-aware joins, connected components and a text classifier."""
