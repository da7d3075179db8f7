"""Jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding job module. The tests
compare each job's output with its reference query.
"""
