"""Predefined jobs that run on the tables in a data directory.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write
tables accept an `output_dir`, which defaults to a new directory under the checkpoint directory.

Each job module has a companion `_sql` module with equivalent DuckDB SQL queries, stored in
constants named after the jobs. The tests compare the results of the two.
"""
