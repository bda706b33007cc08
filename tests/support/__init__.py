"""Shared test helpers: synthetic tables, pure-Python reference implementations of the jobs, and comparison utilities."""
