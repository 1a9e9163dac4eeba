"""Primitives that stay exact and parallel when data is skewed by key, location or time."""
