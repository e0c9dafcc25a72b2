"""Queries and reports built from the sources, profiles and periods."""
