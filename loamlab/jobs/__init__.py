"""Job entry points. Each takes a SparkSession and the raw input directory, and returns a DataFrame.

Jobs that write tables also take `output_dir`, which defaults to a temporary directory that exists
for the lifetime of the Spark application. The `*_sql` modules contain equivalent DuckDB SQL
queries, used to validate the results independently.
"""
