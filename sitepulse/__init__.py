"""sitepulse: hourly power-plant and grid telemetry on Spark.

The package turns stored feed responses into hourly raw snapshots, curates
those snapshots into typed tables, and answers operational questions over
them. Every step is a DataFrame transformation, so one hour and several
years of stored snapshots run through the same plan.

Subpackages:

* ``functions`` - Column-to-Column helpers: label parsers, typing, hour keys,
  XML slicing and code-page checks.
* ``sources`` - table, CSV and Parquet readers and writers of the store.
* ``operators`` - DataFrame-to-DataFrame jobs: curation, response handling,
  carry-forward, ingest and the analytics built on them.
* ``streaming`` - Structured Streaming versions of ingest and curation.
* ``plans`` - ready-made jobs that read a folder of tables and run one job.
"""

__version__ = "0.1.0"
