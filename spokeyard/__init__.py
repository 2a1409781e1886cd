"""spokeyard: a bike-share warehouse built on Spark DataFrames.

Raw feeds of trips, payments, riders and stations are refined into typed
(silver) tables and a dimensional (gold) model of two facts and five
dimensions, then reported on, checked and analysed.  Every job is a plain
function from DataFrames to a DataFrame, or from ``(spark, feed_dir)`` to a
DataFrame for the runnable entry points.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "models"]
