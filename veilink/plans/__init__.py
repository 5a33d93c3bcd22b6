"""End-to-end jobs built from the operators, and their runs over stored tables.

Each ``run_<job>(spark, folder)`` reads the tables it needs from ``folder``
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
"""
