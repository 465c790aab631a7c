"""Domain-independent utilities for large and skewed data: sizing, joins and scratch tables."""
