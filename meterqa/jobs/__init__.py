"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A job reads the tables under ``tables_dir``, applies the standard run
settings of :mod:`meterqa.jobs.standard` and returns a lazy result. Jobs that
store outputs write them under the session's shared checkpoint folder.
"""
