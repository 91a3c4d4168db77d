"""Whole jobs over a folder of click-stream tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<name>.parquet`` each) and returns a DataFrame.  Jobs that
maintain a table write it below the shared work root (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""
