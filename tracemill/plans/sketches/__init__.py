"""Approximate aggregations with known error bounds, using sketches whose size does not grow with traffic volume."""
