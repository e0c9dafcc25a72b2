"""Scalar building blocks: report periods, derived columns and row predicates."""
