"""Relational building blocks: joins, exact counts, per-group picks, intervals, graphs."""
