"""Spark SQL expression builders.

Each function takes and returns SQL strings for ``selectExpr``, ``where`` or ``expr``. This produces
the same plan as ``Column`` objects, with one JVM call per expression instead of several per
operator. String values from settings or callers must always be escaped with ``literal``.
"""
