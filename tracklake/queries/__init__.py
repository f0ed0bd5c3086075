"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write data never modify the input directory: they use a new directory under
``spark.checkpoint.dir`` and return the data they wrote.
"""
