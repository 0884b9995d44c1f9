"""Structured Streaming jobs that keep the map tables current as rows arrive.

Every job reads its source as a stream and keeps its progress in a
checkpoint folder, so a stop and restart resumes where it left off. Outputs
are written so that replaying a micro-batch (which Spark does after a
failure) leaves the same result:

* running totals use Spark's stateful aggregation, and each batch overwrites
  the small result table;
* latest-row tables are kept as a log: each batch, reduced to one row per
  key, is written to its own ``batch_id`` folder with overwrite, and the
  current table is the same reduction over the whole log;
* side tables use the file sink, which commits each batch exactly once.
"""
