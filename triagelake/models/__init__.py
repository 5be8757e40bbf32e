"""Trend, forecast, risk, peer group and alert threshold models, all fitted on Spark."""
