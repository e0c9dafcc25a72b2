"""Keeping reports current while subscription rows arrive (Structured Streaming)."""
