"""Reports: one function per report, each taking ``(spark, data_dir, **parameters)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""
