"""Structured Streaming jobs.

Each job stores its output and checkpoint under one folder, and resumes when restarted with that
folder. Late data is always accepted, so no job uses a watermark.

By default, a job stops after processing the available files. Given a trigger ``interval`` such as
"5 minutes", it keeps polling for new files.
"""
