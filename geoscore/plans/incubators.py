"""Organization jobs: clean the sheet, geocode addresses and tag them with areas.

The online geocoder of a one-machine script is replaced by a distributed join
against a gazetteer of candidate positions per address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.operators import geocode as geo
from geoscore.operators import metrics
from geoscore.operators.spatial import tag_points
from geoscore.functions.text import CITY, clean_value, is_present
from geoscore.sources.areas import read_areas
from geoscore.sources.tables import read_table
from geoscore.plans.sql_common import AREA_EDGES_CTE, MISSING_LIST, NORMALIZE, ORGANIZATIONS_CTE, tag_cte


def sheet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incubator_sheet")


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gazetteer")


def with_address(rows: DataFrame) -> DataFrame:
    """Rows carrying both a street address and a postal code (missing-value markers count as absent)."""
    return rows.where(is_present(F.col("street_address")) & is_present(F.col("postal_code")))


def require_address(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows with both address fields; a missing organization or city becomes null."""
    return (with_address(sheet(spark, root))
            .select(clean_value(F.col("organization")).alias("organization"), "street_address", "postal_code",
                    clean_value(F.col("city")).alias("city")))


def gazetteer_best(spark: SparkSession, root: str) -> DataFrame:
    """One best candidate position per normalized gazetteer address."""
    return geo.gazetteer_best(gazetteer(spark, root))


def geocode_join(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row with a street address, with its gazetteer position or nulls."""
    rows = (sheet(spark, root).where(is_present(F.col("street_address")))
            .select(clean_value(F.col("organization")).alias("organization"), "street_address",
                    clean_value(F.col("postal_code")).alias("postal_code")))
    return (geo.geocode(rows, gazetteer(spark, root))
            .select("organization", "street_address", "postal_code", "latitude", "longitude"))


def geocode_misses(spark: SparkSession, root: str) -> DataFrame:
    """Address keys of kept sheet rows that no gazetteer candidate places, with their row counts."""
    rows = with_address(sheet(spark, root)).select(geo.address_key(F.col("street_address")).alias("address_key"))
    placed = geo.gazetteer_best(gazetteer(spark, root)).where(F.col("latitude").isNotNull()).select("address_key")
    # count per key first, so the anti-join sees one row per key
    return (rows.groupBy("address_key").agg(F.count(F.lit(1)).alias("rows"))
            .join(placed, on="address_key", how="left_anti"))


def incubator_collection(spark: SparkSession, root: str, city: str = CITY) -> DataFrame:
    """Kept sheet rows, geocoded and tagged with the containing area ('NA' when unplaced)."""
    rows = (with_address(sheet(spark, root))
            .select(clean_value(F.col("organization")).alias("organization"), "street_address"))
    located = geo.geocode(rows, gazetteer(spark, root), city=city)
    tagged = tag_points(located, read_areas(spark, root), "longitude", "latitude")
    return tagged.select("organization", "neighbourhood")


def organization_sites(spark: SparkSession, root: str, city: str = CITY) -> DataFrame:
    """Kept sheet rows with an organization: its name, a key for equal names, the address key and the area.

    Names are equal if they differ in case and white space only.
    """
    rows = (with_address(sheet(spark, root))
            .select(F.trim(F.regexp_replace(clean_value(F.col("organization")), r"\s+", " ")).alias("organization"),
                    "street_address", clean_value(F.col("program_type")).alias("program_type"),
                    clean_value(F.col("sector")).alias("sector"))
            .where(F.col("organization").isNotNull()))
    tagged = tag_points(geo.geocode(rows, gazetteer(spark, root), city=city), read_areas(spark, root), "longitude", "latitude")
    return tagged.select("organization", F.lower("organization").alias("name_key"),
                         geo.address_key(F.col("street_address"), city).alias("address_key"), "program_type", "sector", "neighbourhood")


def organization_directory(spark: SparkSession, root: str) -> DataFrame:
    """Each organization once, with its sheet rows, sites and areas."""
    sites = (organization_sites(spark, root).groupBy("name_key", "address_key", "neighbourhood")
             .agg(F.min("organization").alias("organization"), F.count(F.lit(1)).alias("n")))
    return (sites.groupBy("name_key")
            .agg(F.min("organization").alias("organization"), F.sum("n").alias("sheet_rows"), F.count(F.lit(1)).alias("sites"),
                 F.sort_array(F.collect_set("neighbourhood")).alias("neighbourhoods"))
            .drop("name_key"))


def area_programs(spark: SparkSession, root: str) -> DataFrame:
    """Startup programs per area and type: distinct organizations and sites, and the sectors they serve."""
    parts = F.filter(F.transform(F.split(F.coalesce("sector", F.lit("")), ";"), lambda p: F.trim(p)), lambda p: p != "")
    return (organization_sites(spark, root).groupBy("neighbourhood", "program_type")
            .agg(F.count_distinct("name_key").alias("organizations"), F.count_distinct("address_key").alias("sites"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set(parts)))).alias("sectors")))


def area_incubators(spark: SparkSession, root: str) -> DataFrame:
    """Per area: organizations counted with repeats, and all tagged rows."""
    return metrics.area_incubators(incubator_collection(spark, root))


# --------------------------------------------------------------------------- reference SQL (DuckDB)


REQUIRE_ADDRESS_SQL = f"""
SELECT CASE WHEN organization IN ({MISSING_LIST}) THEN NULL ELSE organization END AS organization,
       street_address, postal_code,
       CASE WHEN city IN ({MISSING_LIST}) THEN NULL ELSE city END AS city
FROM incubator_sheet
WHERE street_address IS NOT NULL AND street_address NOT IN ({MISSING_LIST})
  AND postal_code IS NOT NULL AND postal_code NOT IN ({MISSING_LIST})
"""

GAZETTEER_BEST_SQL = f"""
WITH g AS (SELECT {NORMALIZE.format(x="address")} AS address_key, latitude, longitude, priority FROM gazetteer),
best AS (
  SELECT address_key, latitude, longitude, priority,
         row_number() OVER (PARTITION BY address_key ORDER BY priority, latitude, longitude) AS rn
  FROM g WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
n AS (SELECT address_key, count(*) AS candidates FROM g GROUP BY address_key)
SELECT n.address_key, b.latitude, b.longitude, b.priority, n.candidates
FROM n LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (address_key)
"""

INCUBATOR_COLLECTION_SQL = ("WITH " + AREA_EDGES_CTE + "," + ORGANIZATIONS_CTE + ","
                            + tag_cte("org_tagged", "org_located", "longitude", "latitude")
                            + "SELECT organization, neighbourhood FROM org_tagged")

AREA_INCUBATORS_SQL = ("WITH " + AREA_EDGES_CTE + "," + ORGANIZATIONS_CTE + ","
                       + tag_cte("org_tagged", "org_located", "longitude", "latitude") + """
SELECT neighbourhood, count(organization) AS incubator_count, count(*) AS tagged_rows
FROM org_tagged GROUP BY neighbourhood""")

GEOCODE_JOIN_SQL = f"""
WITH rows AS (
  SELECT CASE WHEN organization IN ({MISSING_LIST}) THEN NULL ELSE organization END AS organization,
         street_address,
         CASE WHEN postal_code IN ({MISSING_LIST}) THEN NULL ELSE postal_code END AS postal_code,
         {NORMALIZE.format(x="street_address || ', Toronto, Canada'")} AS akey
  FROM incubator_sheet
  WHERE street_address IS NOT NULL AND street_address NOT IN ({MISSING_LIST})),
best AS (
  SELECT akey, latitude, longitude FROM (
    SELECT {NORMALIZE.format(x="address")} AS akey, latitude, longitude,
           row_number() OVER (PARTITION BY {NORMALIZE.format(x="address")}
                              ORDER BY priority, latitude, longitude) AS rn
    FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1)
SELECT r.organization, r.street_address, r.postal_code, b.latitude, b.longitude
FROM rows r LEFT JOIN best b USING (akey)
"""

GEOCODE_MISSES_SQL = f"""
WITH keys AS (
  SELECT {NORMALIZE.format(x="street_address || ', Toronto, Canada'")} AS address_key
  FROM incubator_sheet
  WHERE street_address IS NOT NULL AND street_address NOT IN ({MISSING_LIST})
    AND postal_code IS NOT NULL AND postal_code NOT IN ({MISSING_LIST})),
placed AS (
  SELECT DISTINCT {NORMALIZE.format(x="address")} AS address_key FROM gazetteer
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT address_key, count(*) AS rows FROM keys
WHERE address_key NOT IN (SELECT address_key FROM placed)
GROUP BY address_key
"""
