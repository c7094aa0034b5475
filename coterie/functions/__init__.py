"""Scalar helpers that build Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``."""
