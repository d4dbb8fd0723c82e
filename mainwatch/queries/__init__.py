"""Every job and report as a function of ``(spark, data_dir)``, using the default settings.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs write to a temporary warehouse
and return their main table; to persist their output or change a setting, call ``mainwatch.plans`` or use the
command line. Each ``*_sql`` module provides DuckDB reference queries used to test the corresponding module.
"""
