"""Interval meter analytics on Spark.

Cleans wide daily meter readings (one row per meter channel and day, 24
quality-coded hourly values) into a long table of good hourly readings and
answers usage and completeness questions over it, as DataFrame jobs.
"""

__version__ = "0.1.0"
