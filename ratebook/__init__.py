"""Effective-dated pricing analytics on Spark.

The library rates payments against versioned price rules (customer rules before
method defaults), computes exact decimal fees, detects rate changes over time and
audits pricing timelines for overlaps, gaps, duplicates and invalid values.

Layout:

* ``sources``   declared schemas, table readers and sinks
* ``functions`` column expressions shared by the operators (validity tests,
  rule precedence, zero filling)
* ``operators`` lazy ``DataFrame -> DataFrame`` building blocks
* ``plans``     whole jobs over a folder of tables, one per report or check
* ``streaming`` incremental rating and streaming aggregates
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
