"""Streaming jobs that incrementally update stored tables from files of order lines or changes.

The jobs accept arbitrarily late data, so they use no watermarks. Their state lives in the stored
tables, and their results are independent of batch boundaries, arrival order and restarts.
"""
