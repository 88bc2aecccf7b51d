"""End-to-end jobs.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. ``data_dir`` is the directory of
input tables. Most jobs also take ``output_dir``, the warehouse directory. They write their tables there, and read its
ledger, dimensions and lookup instead of the input tables when available. Without ``output_dir``, a job reads the input
tables and uses a scratch directory that lasts for the lifetime of the application.
"""
