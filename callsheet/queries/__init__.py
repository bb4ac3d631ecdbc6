"""Predefined queries, each taking a SparkSession and the location of the staging tables.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query holds a DuckDB
reference implementation. It is written independently of the Spark code, and tests compare the two.
"""
