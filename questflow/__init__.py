"""questflow: batch and streaming machine-learning workflow jobs for an online game, on Spark.

The library turns raw daily user dumps into feature matrices, profiles and splits data,
trains and tunes tree models with ``pyspark.ml``, evaluates them per class, scores feature
rows with one model or with one model per A/B cohort, and answers the ad-hoc questions a
data team asks of the results.  Every step is a DataFrame-to-DataFrame function so that
Spark plans, partitions and distributes the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
