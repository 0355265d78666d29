"""tessera: data jobs on Spark DataFrames.

Readers and writers (``sources``), column expressions (``functions``), table
operators (``operators``), whole batch jobs (``plans``) and stream jobs
(``streaming``).
"""
