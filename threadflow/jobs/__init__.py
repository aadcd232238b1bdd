"""Job entry points. Each takes a SparkSession and a data directory, and returns its result.

Jobs that write tables use ``out_dir``, defaulting to a new directory on shared storage. The
``*_sql`` modules provide equivalent DuckDB reference queries that the tests compare against.
"""
