"""Jobs: each function takes ``(spark, root)``, reads the input tables stored
as ``<root>/<name>.parquet`` and returns the job's result as a DataFrame.

Parameters default to the values a daily run uses; ``as_of`` fixes the
instant a job treats as "now", so that results never depend on the clock.
"""
