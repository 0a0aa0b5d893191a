"""Query-level jobs: each reads the landed tables of a data folder, composes operators and returns
a DataFrame. Some modules also hold an independent SQL statement of what a query returns, which
the tests run in DuckDB over the same tables to check the Spark result."""
