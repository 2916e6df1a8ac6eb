"""rollcall: campus records and attendance analytics on Apache Spark.

The package loads, cleans and checks student, staff, marks, gate-pass and
disciplinary records, runs the records reports over them, and turns camera
sightings into per-course attendance registers, in batch or as a stream.

Sub-packages:

* ``rollcall.sources``: Parquet tables, CSV files, JDBC tables and file sinks.
* ``rollcall.functions``: column expressions (dates, rounding, slots, distances).
* ``rollcall.operators``: DataFrame-to-DataFrame steps (cleaning, checks,
  reports, face matching, attendance).
* ``rollcall.plans``: named queries over a folder of input tables and the
  jobs that write tables.
* ``rollcall.streaming``: live presence and counts with Structured Streaming.
"""

__version__ = "0.1.0"
