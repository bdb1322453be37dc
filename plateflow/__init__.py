"""plateflow: purchase, loyalty, order and delivery analytics on Spark.

The library answers the questions a restaurant chain with a loyalty
programme and a pizza delivery service ask of their data: what customers
spend and buy, what members earn, how many pizzas are ordered and how
they are customised, and how fast and reliably couriers deliver.

Layout:

* ``sources``   -- declared table schemas, typed loading of text exports,
  and parsing of the raw courier message feed.
* ``functions`` -- reusable column expressions (elapsed minutes, weekday
  names, topping lists, week numbers).
* ``operators`` -- one function per result, from input DataFrames to a
  lazy result DataFrame. Nothing is collected; Catalyst plans each one.
* ``plans``     -- jobs that read a folder of tables, run operators, and
  write result tables or keep state tables current.
* ``streaming`` -- Structured Streaming versions of the results that must
  stay current as rows arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
