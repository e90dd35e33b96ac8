"""Batch jobs for an admissions office.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables
also take an ``output_dir``. A ``.sql`` file next to a job holds its brute-force reference query.
"""
