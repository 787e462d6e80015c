"""Ready-to-run queries that take a SparkSession and an input directory and return a DataFrame.

A plan reads its inputs, composes operators and jobs, and supplies default parameters that can be
overridden with keyword arguments. Plans that maintain a table accept a `store_dir`; if it is
omitted, they write to a new directory in the shared scratch space.

Each module's companion `<module>_sql.py` defines the same results in plain SQL (DuckDB dialect)
over the input tables. The tests validate every plan against this reference SQL.
"""
