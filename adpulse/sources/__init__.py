"""Table scans and report readers."""
