"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of input tables. A query that runs a job writes to ``output``, or to a
scratch directory by default, and returns the written data. Each topic also has ``.sql`` files with
independent reference implementations, which the tests compare against the queries.
"""
