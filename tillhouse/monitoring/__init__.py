"""Monitors the daily pipeline run using its control documents and scheduler events."""
