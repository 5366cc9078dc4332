"""Structured Streaming jobs.

Ratings can arrive years late and must all be counted, which rules out a watermark. Without one, Spark's
state store would hold the entire history on the executors. These jobs persist their state in tables
instead, and merge each micro-batch into them exactly once.
"""
