"""Strict parsing, inventory and load preparation of delivered CSV files, stored one per row.

For an extract too large to store as a single value, see :mod:`tillhouse.deliveries.intake`.
"""
