"""Queries as functions of (spark, data folder), with DuckDB reference SQL beside them, and batch jobs."""
