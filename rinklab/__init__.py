"""rinklab: expected-goals analytics for ice-hockey play-by-play data on Apache Spark.

Every public function takes and returns Spark DataFrames (or writes tables); the heavy
work runs as Spark joins, aggregations, windows and Structured Streaming queries.
"""

__version__ = "0.1.0"
