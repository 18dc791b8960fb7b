"""Structured Streaming jobs over the feed tables.

Each job reads a table as a file stream, keeps its progress in a checkpoint
folder (so a stopped job resumes where it stopped), and leaves a table whose
final content does not depend on micro-batch boundaries or restarts.
"""
