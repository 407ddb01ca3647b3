"""Ready-made jobs: each reads a folder of tables and runs one job.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
input tables, and returns a DataFrame. Jobs that store data write under the
session's work folder (``spark.checkpoint.dir``), in a store keyed by the
input folder, and return what they stored.
"""
