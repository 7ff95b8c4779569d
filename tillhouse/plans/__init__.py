"""Workflows that orchestrate the data lake's pipeline stages."""
