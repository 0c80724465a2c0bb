"""Batch jobs, grouped by domain.

Each job has a transformation function that takes DataFrames, and an entry point that takes
`(spark, data_dir)` and runs it on the Parquet tables in that directory. Jobs that write output also
take an `output_dir`. A `.sql` file next to a job defines its expected result in plain DuckDB SQL for
the tests.
"""
