"""Approximate aggregates from mergeable sketches, trading a small, known error for less shuffle."""
