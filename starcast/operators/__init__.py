"""Reusable DataFrame transformations. They take column names and are independent of the storage layout."""
