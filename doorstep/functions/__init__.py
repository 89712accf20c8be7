"""Row-level SQL expression builders.

Each function takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` and ``expr``.
A projection built this way needs a single JVM call rather than one per operator.
"""
