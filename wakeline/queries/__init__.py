"""Built-in queries over a directory of input tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that persist tables write them to a new directory
under `spark.checkpoint.dir`; call the underlying job or operator directly to choose the output path.
"""
