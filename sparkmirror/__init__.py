"""Replicate, maintain and reconcile day-partitioned event tables with Spark.

The package is organised by role:

* ``functions``  - column expressions: day partitions, row checksums, text canonicalisation.
* ``sources``    - declared schemas, readers, the partitioned table layout, file sinks.
* ``operators``  - batch jobs: reconciliation, maintenance, snapshots, transfer, reports.
* ``streaming``  - Structured Streaming jobs: push, exactly-once ingest, change replay.
* ``plans``      - ready-to-run jobs that read a folder of source tables and call the operators.
"""

__version__ = "0.1.0"
