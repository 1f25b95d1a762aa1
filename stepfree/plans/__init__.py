"""End-to-end jobs that read a data directory, apply operators, write output and return the result.

Each job takes ``(spark, data_dir)``. Jobs that write output also take ``output_dir`` and overwrite
their tables there on rerun. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
