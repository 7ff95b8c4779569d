"""Machine learning models that complement the rule-based customer and location metrics.

Every model trains on the full history, weighted toward recent days. Results are deterministic
regardless of input row order or partitioning.
"""
