"""Operators for preparing language-model training text on Spark.

Each module holds one operator that takes DataFrames (or a path for model
files) and a thin job of ``(spark, root)`` that applies it to the tables under
``root``.  The operators keep no state between calls.  Intermediate tables are
written under the folder that ``spark.checkpoint.dir`` names, so that a lost
executor costs only the tasks it ran.
"""
