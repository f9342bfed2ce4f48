"""Built-in queries: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that write data use a new lake under the session's scratch folder. Each ``*_sql`` module
defines the expected results of the corresponding query module in DuckDB SQL.
"""
