"""Reusable Spark SQL expressions.

Helpers take and return SQL expression strings, so rules, measures and models can be declared at import
time, before a SparkSession exists, and are evaluated entirely in the JVM. Caller-supplied values are
always escaped with :func:`tallyhouse.functions.expressions.literal`.
"""
