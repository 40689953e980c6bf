"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where`` or
``functions.expr``. The expressions use only built-in functions, so they run entirely in the JVM.
"""
