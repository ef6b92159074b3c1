"""Structured Streaming jobs for incoming trace files and live packet feeds."""
