"""Structured Streaming jobs over extract files as they arrive.

Each job keeps its progress in a checkpoint folder, so a stopped job
restarted on the same folders resumes where it stopped: no file is read
twice and no row is lost or counted twice.
"""
