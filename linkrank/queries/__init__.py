"""Predefined queries over a directory of crawl tables.

Each query takes a SparkSession and the data directory, whose tables are listed in
``linkrank.sources.tables``, and returns a DataFrame. Queries write files to their ``output``
directory, if they accept one and it is set, and otherwise to scratch space that lasts for the
lifetime of the application.

Where a result can be expressed in SQL, an equivalent DuckDB statement is defined next to the
query. It documents the expected result and serves as the reference in tests.
"""
