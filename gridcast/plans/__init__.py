"""Ready-made jobs over a folder of grid tables.

Each function takes a session and the folder holding the Parquet tables
(``power_plants``, ``substations``, ``transmission_lines``,
``balance_reports``, ``feed_lines``, ``generation_monthly``) and returns the
result DataFrame of one report.  Where a report's result can be stated in
SQL, the SQL sits beside its function as a constant; the tests run it with
DuckDB over the same tables as an independent check.
"""
