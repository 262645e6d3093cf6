"""feedloom: batch and streaming jobs for a directory of syndicated audio feeds.

The package turns the raw inputs of a feed directory (hand-written YAML records, a
stored JSON catalog, feed-index lookups, episode deliveries, fetched RSS documents and
cover images) into a curated catalog and its published listings, as Spark DataFrame
jobs that partition and shuffle like any other Spark SQL workload.

Layout:

* ``functions``  column expressions (slugs, escaping, address matching, month arithmetic)
* ``sources``    decoders that turn raw file and response tables into typed tables
* ``operators``  DataFrame -> DataFrame building blocks (joins, aggregates, rankings)
* ``plans``      end-to-end jobs that read a folder of tables and compose the operators
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
