"""Exact distributions of header fields, and the same statistics for the columns of any table."""
