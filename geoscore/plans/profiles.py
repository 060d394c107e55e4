"""Area metrics next to the open-data profiles of the same areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.functions.text import to_long
from geoscore.plans import businesses, catalog, incubators, rsvp
from geoscore.sources.areas import read_areas

METRICS = {"responses": "sum_responses", "businesses": "n_businesses", "organizations": "incubator_count"}


def area_profiles_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Responses, businesses and organizations per 1,000 residents, for each catalog package and area.

    Packages may state different populations and are never mixed. Within one, the record with the greatest
    id that states a positive whole number counts.
    """
    record = F.col("record")
    stated = to_long(record["POPULATION"])
    order = F.coalesce("record_id", F.lit(-(1 << 63)))
    profiles = (catalog.neighbourhood_catalog_load(spark, root)
                .groupBy("package_id", to_long(record["AREA_ID"]).alias("area_id"))
                .agg(F.max(F.when(stated > 0, F.struct(order.alias("at"), stated.alias("n"))))["n"].alias("population")))
    found = (read_areas(spark, root).select("area_id", "feature_index", "area_name").join(profiles, "area_id")
             .withColumnRenamed("area_name", "neighbourhood"))
    for source in (rsvp.area_responses, businesses.area_businesses, incubators.area_incubators):
        found = found.join(source(spark, root), "neighbourhood", "left")
    found = found.withColumns({name: F.coalesce(column, F.lit(0)) for name, column in METRICS.items()})
    return found.select("package_id", "feature_index", F.col("neighbourhood").alias("area_name"), "population", *METRICS,
                        *[(F.col(name) * 1000 / F.col("population")).alias(f"{name}_per_1000") for name in METRICS])
