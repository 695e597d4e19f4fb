"""Runnable jobs: each takes a session and the folder holding the delivered
tables (``call_records``, ``cell_sites``, ``landed_files`` as Parquet) and
returns its result as a DataFrame.

Several modules also carry reference SQL (DuckDB dialect) for a job, as a
top-level constant named for what it computes; the tests run it over the
same tables, registered as views under their own names, and compare.
"""
