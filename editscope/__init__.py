"""editscope: Spark-native analytics over wiki revision histories.

The package turns raw XML history dumps, a change feed and a serving-layer
put log into per-article and per-contributor statistics, contention reports
and a keyed cell table.  Everything is expressed as DataFrame / SQL /
Structured Streaming plans so Catalyst can prune, push down and partially
aggregate; no step collects data to the driver.

Layout:

* ``functions`` - column expressions for the business rules (revert flag,
  bot filter, buckets, tiers, strict text-to-number parsing).
* ``sources`` - readers for the stored tables, raw dump files and part files.
* ``operators`` - DataFrame-in / DataFrame-out building blocks.
* ``plans`` - complete jobs, each taking ``(spark, source_dir)``.
* ``streaming`` - Structured Streaming jobs over the change feed and put log.
"""

__version__ = "0.1.0"
