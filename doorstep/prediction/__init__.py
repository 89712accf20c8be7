"""Models that predict the risk of late deliveries and failed attempts."""
