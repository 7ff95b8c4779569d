"""Data quality assessment of raw text extracts: profiling, keys, dates and pricing logic."""
