"""Jobs that run on a directory of input datasets. Each query takes ``(spark, data_dir)``.

Queries use the offline models from :mod:`promptframe.queries.settings` and write their tables to a
new namespace in the shared working directory. If a query's result can be expressed in SQL, the
adjacent ``<NAME>_SQL`` constant holds the DuckDB equivalent, and the tests compare the two.
"""
