"""Runnable jobs: each takes ``(spark, source_dir, **parameters)`` and returns a DataFrame.

``source_dir`` is a folder holding one Parquet dataset per input table
(``appointments.parquet``, ``outbox.parquet``, ...). Jobs are lazy: nothing
runs until the caller writes or collects the result.
"""
