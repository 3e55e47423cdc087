"""Entry points that connect the operators to stored tables.

A report takes `(spark, source)` and returns a DataFrame. A job takes `(spark, source, target)`,
commits tables to the warehouse at `target` and returns its main result as stored. A job reads each
input table from `target` if it exists there and falls back to `source`, so jobs with the same
target can be chained and `source` is never modified. Without a target, a job writes to a new
directory in the shared scratch space.

The .sql files next to the code are equivalent DuckDB reference queries; see `starwake.plain_sql`.
"""
