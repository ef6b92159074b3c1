"""Data quality checks on the stored values that features are computed from."""
