"""Structured Streaming jobs.

Each job processes all available input, stops, and resumes from its checkpoint on the next run.
"""
