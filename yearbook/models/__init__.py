"""Statistical models for panel data.

Each model computes summary statistics with Spark aggregations, solves a system whose size depends only on
the number of years or indicators, and applies the solution as a column expression.
"""
