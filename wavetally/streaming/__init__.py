"""Streaming jobs that keep tables up to date as uploads and forms arrive during fieldwork.

Each job takes a streaming DataFrame and an output folder, and returns a writer for
``runner.start``. Late data is never dropped, so there are no watermarks. Batch boundaries,
arrival order, duplicate rows and restarts do not affect the final tables.
"""
