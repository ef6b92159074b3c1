"""Compute and store the 117-feature trace profile, and analyse it across traces."""
