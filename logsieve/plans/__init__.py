"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the deployment's
tables from ``tables_dir`` and returns the job's result as a DataFrame.

The parameters a dashboard panel or batch job was configured with (time
ranges, filters, limits) are module constants next to the job.
"""
