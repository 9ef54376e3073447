"""Structured Streaming jobs that incrementally update stored tables.

The billing system corrects data from months ago and delivers changes days late, and results must not
depend on arrival time. A watermark would drop such late data, and without one Spark's state store would
grow unbounded. Each job therefore keeps its state in tables and reads only the part that a batch affects.
"""
