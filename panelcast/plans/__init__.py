"""Batch jobs, grouped by domain.

Every job is called as `job(spark, data_dir)` and returns its main result. Jobs that also write
tables accept an `output_dir`, which defaults to scratch space. If a job can be expressed in SQL,
a `.sql` file named after it is stored alongside it, and the tests check that both give the same result.
"""
