"""geoscore: neighbourhood scoring on Spark.

Place businesses, organizations and event RSVPs into city areas with
distributed spatial joins, aggregate them per area and combine the results
into a per-area score. Every job is a DataFrame transformation that Spark
plans, partitions and shuffles; nothing is collected to the driver.
"""

__all__ = ["session"]
