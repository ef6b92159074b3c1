"""Models trained on trace, flow, host and minute features with Spark ML."""
