"""Batch jobs that publish tables: the nightly refresh, its steps and the incremental loads."""
