"""Structured Streaming jobs that incrementally update results from out-of-order data.

Users enter and correct workouts weeks after the fact, so the jobs use no watermarks and never
drop late-arriving rows.
"""
