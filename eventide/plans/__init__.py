"""Queries over the feed tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet file per feed table
(``taxi_rides.parquet``, ``taxi_fares.parquet`` ...). Next to a query whose
result SQL can state exactly sits a ``*_SQL`` constant: the same result in
DuckDB SQL over views named like the tables, used by the tests.
"""
