"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns its result DataFrame.

``tables_dir`` is a folder of one-Parquet-per-table exports (``order_lines.parquet``,
``accounts.parquet``, ...).  Jobs that own a table write it under ``output_dir``
when given, otherwise under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``), and return what they wrote, read back.
"""
