"""Shared column expressions for dates, numbers, labels and RAG bands.

All use Spark built-in functions, return null instead of failing on malformed input, and are
independent of the session time zone and ANSI mode.
"""
