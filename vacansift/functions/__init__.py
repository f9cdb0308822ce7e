"""Scalar SQL expression builders for text, dates, links, locations, salaries and JSON payloads.

Each function takes and returns Spark SQL expression strings, for use in `selectExpr`, `where`,
`F.expr` or `spark.sql`. The expressions use only built-in functions, so they run in the JVM, and
none depends on the session time zone.
"""
