"""Scalar and aggregate expressions.

Each helper takes and returns Spark SQL expression strings for use in `selectExpr`, `where` and `expr`. They use
only built-in functions, and their results are independent of the session time zone and ANSI mode.
"""
