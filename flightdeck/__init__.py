"""flightdeck: flight operations analytics on Spark.

Ingests nested flight records from a flight-status feed, keeps a date-partitioned
store with a rolling retention window, flattens it, computes status and airport
traffic reports, and trains, evaluates and applies a delay classifier. Every operator
is a function from DataFrames to DataFrames; jobs in :mod:`flightdeck.queries` and
:mod:`flightdeck.plans` wire them to tables.
"""

__all__ = ["schema", "session"]
