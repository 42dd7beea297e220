"""Ready-made queries: each takes a session and a data folder, and returns a DataFrame.

The folder holds the input tables as ``<name>.parquet``; see :mod:`scrollgauge.queries.inputs`. A
query that stores tables or models does so in a scratch warehouse of its own. Beside each module,
``<module>_sql`` states the same results in DuckDB SQL, which the tests hold the queries to.
"""
