"""Ingest trace files into the packet store and track which files have been received."""
