"""Batch jobs. Each takes a SparkSession and a data directory and returns its result.

Most also accept `state_dir`. Reuse the same directory to resume from the previous run, or omit
it for a trial run in a new directory under `spark.checkpoint.dir`. Jobs that can be expressed in
SQL have a reference query in `sql/`, and the tests check their output against it.
"""
