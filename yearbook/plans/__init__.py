"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also accept an `output_dir`, which defaults to a new directory under the cluster's
`spark.checkpoint.dir`. The `.sql` file next to a job contains the equivalent DuckDB query.
"""
