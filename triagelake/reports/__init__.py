"""Transformations that build Gold tables and dashboard measures from cleaned DataFrames."""
