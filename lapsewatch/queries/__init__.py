"""Built-in queries: each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries run the operators and jobs on a directory of tables, using the dates in ``calendar``. Job
output is written to a new directory under ``spark.checkpoint.dir``. Queries that can be expressed
in SQL have a DuckDB reference file of the same name in their package, used by the tests.
"""
