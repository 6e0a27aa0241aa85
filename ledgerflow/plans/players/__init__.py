"""Player analytics: deposits, engagement and anomaly detection."""
