"""Predefined queries over a data directory, each with the signature ``(spark, data_dir)``.

A query applies operators or a job to the tables of a ``Catalog`` and returns a flat DataFrame.
Intermediate job output is written to a new directory under ``spark.checkpoint.dir``. Results
represent images as ``weighted_sum``, a checksum that depends on each pixel's value and position.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, where expressible.
"""

# Name of the serving model, and the default test data directory for prediction requests.
SERVING_MODEL = "current"
MAIN_FOLDER = "runs/main"
