"""Business reports.

Each report takes DataFrames with the Gold schemas, so the same code can run on a stored snapshot
or, through the job in the same module, directly on a source directory.
"""
