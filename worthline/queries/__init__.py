"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that write tables run their job in a new scratch warehouse and read the result back from it.
"""
