"""Each job against its reference SQL in DuckDB, on a scale folder and on the odd-rows copy."""

from __future__ import annotations

import pytest

from tables import data_dir, duck, duck_rows, rows_of
from geoscore.plans import areas, businesses, catalog, incubators, publish, rsvp, scorecard, search

CASES = {
    "point_in_polygon": (businesses.point_in_polygon, businesses.POINT_IN_POLYGON_SQL),
    "radius_join": (businesses.radius_join, businesses.RADIUS_JOIN_SQL),
    "nearest_k": (businesses.nearest_k, businesses.NEAREST_K_SQL),
    "distinct_businesses": (businesses.distinct_businesses, businesses.DISTINCT_BUSINESSES_SQL),
    "business_collection": (businesses.business_collection, businesses.BUSINESS_COLLECTION_SQL),
    "area_businesses": (businesses.area_businesses, businesses.AREA_BUSINESSES_SQL),
    "area_businesses_as_written": (businesses.area_businesses_as_written, businesses.AREA_BUSINESSES_AS_WRITTEN_SQL),
    "require_address": (incubators.require_address, incubators.REQUIRE_ADDRESS_SQL),
    "gazetteer_best": (incubators.gazetteer_best, incubators.GAZETTEER_BEST_SQL),
    "incubator_collection": (incubators.incubator_collection, incubators.INCUBATOR_COLLECTION_SQL),
    "area_incubators": (incubators.area_incubators, incubators.AREA_INCUBATORS_SQL),
    "latest_counts": (rsvp.latest_counts, rsvp.LATEST_COUNTS_SQL),
    "rsvp_area_enrichment": (rsvp.rsvp_area_enrichment, rsvp.RSVP_AREA_ENRICHMENT_SQL),
    "area_responses": (rsvp.area_responses, rsvp.AREA_RESPONSES_SQL),
    "response_totals_as_written": (rsvp.response_totals_as_written, rsvp.RESPONSE_TOTALS_AS_WRITTEN_SQL),
    "merge_metrics": (scorecard.merge_metrics, scorecard.MERGE_METRICS_SQL),
    "area_scorecard": (scorecard.area_scorecard, scorecard.AREA_SCORECARD_SQL),
    "area_scorecard_six_bins": (scorecard.area_scorecard_six_bins, scorecard.AREA_SCORECARD_SIX_BINS_SQL),
    "metric_long_format": (scorecard.metric_long_format, scorecard.METRIC_LONG_FORMAT_SQL),
    "top_areas": (scorecard.top_areas, scorecard.TOP_AREAS_SQL),
    "coverage_gaps": (scorecard.coverage_gaps, scorecard.COVERAGE_GAPS_SQL),
    "unplaced_points": (scorecard.unplaced_points, scorecard.UNPLACED_POINTS_SQL),
    "geocode_join": (incubators.geocode_join, incubators.GEOCODE_JOIN_SQL),
    "geocode_misses": (incubators.geocode_misses, incubators.GEOCODE_MISSES_SQL),
    "search_response_unnest": (search.search_response_unnest, search.SEARCH_RESPONSE_UNNEST_SQL),
    "search_retry_outcome": (search.search_retry_outcome, search.SEARCH_RETRY_OUTCOME_SQL),
    "business_hits_tagged": (search.business_hits_tagged, search.BUSINESS_HITS_TAGGED_SQL),
    "first_active_resource": (catalog.first_active_resource, catalog.FIRST_ACTIVE_RESOURCE_SQL),
    "catalog_records": (catalog.catalog_records, catalog.CATALOG_RECORDS_SQL),
    "area_adjacency": (areas.area_adjacency, areas.AREA_ADJACENCY_SQL),
    "area_centres": (areas.area_centres, areas.AREA_CENTRES_SQL),
    "area_scorecard_from_search": (scorecard.area_scorecard_from_search, scorecard.AREA_SCORECARD_FROM_SEARCH_SQL),
    "area_scorecard_as_written": (scorecard.area_scorecard_as_written, scorecard.AREA_SCORECARD_AS_WRITTEN_SQL),
    "merge_metrics_as_written": (scorecard.merge_metrics_as_written, scorecard.MERGE_METRICS_AS_WRITTEN_SQL),
    "rating_shrinkage": (businesses.rating_shrinkage, businesses.RATING_SHRINKAGE_SQL),
    "centre_area_mismatch": (businesses.centre_area_mismatch, businesses.CENTRE_AREA_MISMATCH_SQL),
    "listing_quality": (businesses.listing_quality, businesses.LISTING_QUALITY_SQL),
    "conform_changelog": (publish.conform_changelog, publish.CONFORM_CHANGELOG_SQL),
    "area_polygons": (areas.area_polygons, areas.AREA_POLYGONS_SQL),
    "area_polygon_checks": (areas.area_polygon_checks, areas.AREA_POLYGON_CHECKS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    got = rows_of(job(spark, root))
    want = duck_rows(duck(root), sql)
    assert len(got) == len(want)
    assert got == want
