"""Named queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries never modify the data directory. A query that wraps a write job runs it against a new
store in shared scratch space and returns the job's output.

Where the result can be specified exactly, a `<query>.sql` file next to the code provides an
equivalent reference implementation in DuckDB SQL; see `statements`.
"""
