"""contrail: airline booking and flight-delay analytics on Apache Spark.

The library turns raw airline feeds into reports and models:

* booking feed lines -> typed bookings, route rankings, city pairs, carrier and
  price summaries, token counts (batch and Structured Streaming);
* on-time flight records -> delay features, delay rates, a linear delay
  classifier (train, evaluate, save, load, score in batch and on a stream);
* prediction logs written by the scoring stream -> confusion counts and metrics.

Everything is expressed with DataFrames and built-in column expressions so that
Catalyst can prune columns, push filters into the scan and keep the work inside
whole-stage code generation.
"""

__version__ = "0.1.0"
