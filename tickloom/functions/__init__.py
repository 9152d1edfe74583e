"""Scalar expression helpers.

Except for the Avro codec, these take and return Spark SQL expression strings, so they can be
composed and passed to ``selectExpr``, ``where``, ``expr`` or ``spark.sql``. All of them compile to
built-in functions.
"""
