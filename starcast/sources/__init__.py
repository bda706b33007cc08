"""Readers for raw tables and CSV exports, and storage for job outputs."""
