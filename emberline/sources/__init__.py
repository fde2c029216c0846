"""Data sources. Every source has an explicit schema; none is inferred from the data."""
