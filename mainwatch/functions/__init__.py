"""Column expressions composed of built-in Spark functions, plus helpers for the few tasks that run Python UDFs."""
