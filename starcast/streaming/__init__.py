"""Streaming jobs that incrementally update output tables as new files arrive in the raw tables.

Each call processes the files added since the last call with the same ``out_dir`` and returns the current result.
"""
