"""tallyclock: shift-aware time and attendance analytics on Apache Spark.

Punches are matched to rostered shifts, summarized per shift, and turned
into daily reports, monthly grids and calendars, analytics and data-quality
findings, all as DataFrame plans on Spark's built-in functions.
"""
