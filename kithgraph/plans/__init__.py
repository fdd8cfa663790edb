"""Reports and batch jobs built from the operators.

Each takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that write tables also
take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
equivalent DuckDB reference queries, and the tests compare the results of the two.
"""
