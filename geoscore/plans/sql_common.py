"""Shared DuckDB SQL pieces for the reference SQL of the jobs.

The reference SQL states what a job returns in the plainest way: every point
is tested against every edge of every polygon part whose box holds it, and
every centre against every business. It runs in DuckDB over the same tables,
registered as views under their table names, and is compared with the Spark
jobs in the tests.
"""

from __future__ import annotations

from geoscore.functions.text import MISSING_TOKENS

MISSING_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# Edges of every polygon part: one row per consecutive pair of ring positions,
# with the part's bounding box.
AREA_EDGES_CTE = """
area_geo AS (
  SELECT feature_index, area_name,
         CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
              THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
              ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS parts
  FROM areas),
area_part AS (
  SELECT feature_index, area_name, unnest(range(1, len(parts) + 1)) AS part_no, parts FROM area_geo),
area_ring AS (
  SELECT feature_index, area_name, part_no, unnest(range(1, len(parts[part_no]) + 1)) AS ring_no,
         unnest(parts[part_no]) AS ring FROM area_part),
area_pos AS (
  SELECT feature_index, area_name, part_no, ring_no, ring, unnest(range(1, len(ring))) AS i FROM area_ring),
area_edge0 AS (
  SELECT feature_index, area_name, part_no, ring_no,
         ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2 FROM area_pos),
area_edges AS (
  SELECT e.*, b.bx0, b.bx1, b.by0, b.by1
  FROM area_edge0 e JOIN (
    SELECT feature_index, part_no, min(least(x1, x2)) AS bx0, max(greatest(x1, x2)) AS bx1,
           min(least(y1, y2)) AS by0, max(greatest(y1, y2)) AS by1
    FROM area_edge0 GROUP BY feature_index, part_no) b USING (feature_index, part_no))
"""


def tag_cte(out: str, src: str, lon: str, lat: str) -> str:
    """CTEs naming ``out``: every row of ``src`` plus ``neighbourhood`` by brute-force containment."""
    cross = f"(e.x2 - e.x1) * (s.{lat} - e.y1) - (e.y2 - e.y1) * (s.{lon} - e.x1)"
    return f"""
{out}_src AS (SELECT *, row_number() OVER () AS _rid FROM {src}),
{out}_ring AS (
  SELECT s._rid, e.feature_index, e.area_name, e.part_no, e.ring_no,
         bool_or({cross} = 0
                 AND s.{lon} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND s.{lat} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
         sum(CASE WHEN (e.y1 > s.{lat}) <> (e.y2 > s.{lat}) AND (({cross}) > 0) = (e.y2 > e.y1)
                  THEN 1 ELSE 0 END) AS crossings
  FROM {out}_src s JOIN area_edges e
    ON s.{lon} > e.bx0 AND s.{lon} < e.bx1 AND s.{lat} > e.by0 AND s.{lat} < e.by1
  GROUP BY s._rid, e.feature_index, e.area_name, e.part_no, e.ring_no),
{out}_pp AS (
  SELECT _rid, feature_index, area_name,
         bool_and(NOT on_edge AND crossings % 2 = CASE WHEN ring_no = 1 THEN 1 ELSE 0 END) AS inside
  FROM {out}_ring GROUP BY _rid, feature_index, area_name, part_no),
{out}_hit AS (
  SELECT _rid, arg_max(area_name, feature_index) AS nb FROM {out}_pp
  WHERE inside GROUP BY _rid),
{out} AS (
  SELECT s.* EXCLUDE (_rid), coalesce(h.nb, 'NA') AS neighbourhood
  FROM {out}_src s LEFT JOIN {out}_hit h USING (_rid))
"""


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (f"2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) "
            f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


# Businesses within 2 km of each centre, 50 nearest per centre, once each.
BUSINESS_HITS_CTE = f"""
bz_pairs AS (
  SELECT c.feature_index, p.business_id, p.name, p.rating, p.review_count, p.longitude, p.latitude,
         {haversine_sql('c.longitude', 'c.latitude', 'p.longitude', 'p.latitude')} AS distance_m
  FROM areas c CROSS JOIN listings p
  WHERE p.longitude IS NOT NULL AND p.latitude IS NOT NULL),
bz_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feature_index ORDER BY round(distance_m, 3), business_id) AS rank
  FROM bz_pairs WHERE distance_m <= 2000),
bz_hits AS (SELECT * FROM bz_ranked WHERE rank <= 50),
bz_found AS (SELECT DISTINCT business_id, name, rating, review_count, longitude, latitude FROM bz_hits)
"""

NORMALIZE = "trim(regexp_replace(lower({x}), '\\s+', ' ', 'g'))"

# Sheet rows with both address fields, geocoded through the best gazetteer candidate.
ORGANIZATIONS_CTE = f"""
org_rows AS (
  SELECT CASE WHEN organization IS NULL OR organization IN ({MISSING_LIST}) THEN NULL ELSE organization END
           AS organization,
         {NORMALIZE.format(x="street_address || ', Toronto, Canada'")} AS akey
  FROM incubator_sheet
  WHERE street_address IS NOT NULL AND street_address NOT IN ({MISSING_LIST})
    AND postal_code IS NOT NULL AND postal_code NOT IN ({MISSING_LIST})),
gaz_ranked AS (
  SELECT {NORMALIZE.format(x="address")} AS akey, latitude, longitude,
         row_number() OVER (PARTITION BY {NORMALIZE.format(x="address")}
                            ORDER BY priority, latitude, longitude) AS rn
  FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
org_located AS (
  SELECT o.organization, g.latitude, g.longitude
  FROM org_rows o LEFT JOIN (SELECT * FROM gaz_ranked WHERE rn = 1) g USING (akey))
"""

# Newest cumulative count per changelog key (nulls equal), largest count on ties.
LATEST_COUNTS_CTE = """
cl_marked AS (
  SELECT *, max(batch_id) OVER (PARTITION BY group_name, group_city, group_lat, group_lon, response) AS mb
  FROM rsvp_changelog),
cl_latest AS (
  SELECT group_name, group_city, group_lat, group_lon, response, max(response_count) AS response_count,
         max(batch_id) AS batch_id
  FROM cl_marked WHERE batch_id = mb
  GROUP BY group_name, group_city, group_lat, group_lon, response)
"""


def score_ctes(b: str, r: str, i: str, max_bin: int = 5) -> str:
    """CTEs ending in ``scored``: merge three per-area aggregates by name, fill, cap, bin and multiply."""
    return f"""
names AS (SELECT neighbourhood FROM {b} UNION SELECT neighbourhood FROM {r} UNION SELECT neighbourhood FROM {i}),
merged AS (
  SELECT n.neighbourhood, coalesce(b.avg_rating, 0) AS avg_rating, coalesce(b.sum_reviews, 0) AS sum_reviews,
         coalesce(r.sum_responses, 0) AS raw_responses, coalesce(i.incubator_count, 0) AS incubator_count
  FROM names n LEFT JOIN {b} b USING (neighbourhood) LEFT JOIN {r} r USING (neighbourhood)
       LEFT JOIN {i} i USING (neighbourhood)),
scored AS (
  SELECT neighbourhood, least(raw_responses, 50) AS sum_responses, avg_rating, sum_reviews, incubator_count,
         least(raw_responses, 50) * avg_rating * incubator_count
           * least({max_bin}, greatest(1, CAST(ceil(sum_reviews / 1000) AS BIGINT))) AS combined
  FROM merged)
"""


def score_select(b: str, r: str, i: str, max_bin: int = 5) -> str:
    return score_ctes(b, r, i, max_bin) + "SELECT * FROM scored"
