"""Predefined jobs. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Jobs that write tables also take ``output_folder``. If it is omitted, they write to a scratch folder under
``spark.checkpoint.dir``, which exists for the lifetime of the application. Streaming jobs also take
``checkpoint_folder`` and resume when rerun with the same folders. Scoring and evaluation jobs take ``saved``,
which specifies the locations of a feature store and a model folder.

A job may have a ``.sql`` file of the same name next to it. This is a reference query in plain
DuckDB SQL, not optimized for scale, and the tests compare the job's output against it.
"""
