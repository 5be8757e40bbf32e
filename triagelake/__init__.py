"""Spark pipelines for emergency-care statistics and live arrivals, from raw files to dashboard tables."""
