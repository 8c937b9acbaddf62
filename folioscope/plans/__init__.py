"""The jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``.
Jobs that write tables keep them under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote.
"""
