"""Models trained on the records: author attribution, link recommendation, clustering and file anomaly detection."""
