"""Runnable jobs and reports, one function per job taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that
write tables put them under a fresh folder inside the shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
