"""Reports on the host communication graph."""
