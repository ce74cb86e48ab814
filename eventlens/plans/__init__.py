"""The shop's analyses, one module per domain.

Each analysis has a transformation over DataFrames with its constants as
parameters, and a job function of ``(spark, folder)`` that reads the input
tables from ``folder`` and returns the result.  Where a result can be stated
in SQL, the module carries that SQL as a constant named after the result, for
DuckDB over the same tables (registered as views under their table names,
timestamps read as UTC instants); the test-suite compares the two.
"""
