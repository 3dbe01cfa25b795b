"""Territorial indicators of service supply, computed as Spark DataFrame jobs.

The library turns administrative course microdata (who offers how many seats of a
degree, and where) into coverage, concentration, quality and equity indicators per
state and locality, then ranks, correlates and validates them before publication.

Layout:

* ``functions``  -- Column expressions shared by every job (text folding, count
  coercion, rounding) and the indicator catalog.
* ``sources``    -- readers and writers for the raw deliveries and published files.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks (dedupe, filters,
  joins, aggregates, indices, statistics, checks).
* ``plans``      -- named jobs of signature ``(spark, base_dir, ...)`` that read the
  input tables under ``base_dir`` and return a result DataFrame.
* ``streaming``  -- Structured Streaming jobs that keep state tables current as
  census deliveries arrive.

Null means "no source" everywhere: no job imputes a missing input.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
