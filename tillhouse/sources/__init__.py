"""Readers and writers for source tables, the date-partitioned lake, reports and stored tables."""
