"""Data quality checks on the published data and on the effects of cleaning and merging it."""
