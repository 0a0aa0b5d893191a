"""MLlib model jobs: forecast, shock risk, anomaly, segmentation, text, imagery and causal effect."""
