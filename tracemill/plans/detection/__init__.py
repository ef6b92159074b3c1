"""Detection of scans, floods and other anomalies, and metrics for analyst-labelled anomalies."""
