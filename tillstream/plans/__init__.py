"""Predefined pipelines over a directory of stored tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write data also accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``. Streaming plans replay the
stored table through the same job used for live data and return its committed output.
"""
