"""Spark SQL expression builders for column-level transformations.

Every function takes and returns SQL expression strings for ``selectExpr``, ``where`` or ``expr``.
Applying a rule to a hundred columns therefore takes one JVM call instead of thousands, and the
same rule works on a column and inside a SQL lambda. All expressions use only built-in functions.
"""
