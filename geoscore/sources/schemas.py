"""Declared schemas of the stored input tables.

Reading with a declared schema skips Spark's footer-reading job on every scan
and fails fast when a table's layout drifts.
"""

from __future__ import annotations

TABLE_SCHEMAS = {
    "areas": "feature_index BIGINT, area_id BIGINT, area_short_code STRING, area_name STRING, "
             "longitude DOUBLE, latitude DOUBLE, geometry STRING",
    "rsvp_messages": "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
                     "`timestamp` TIMESTAMP, timestampType INT",
    "rsvp_changelog": "group_name STRING, group_city STRING, group_lat DOUBLE, group_lon DOUBLE, response STRING, "
                      "response_count BIGINT, batch_id BIGINT",
    "listings": "business_id STRING, alias STRING, name STRING, rating DOUBLE, review_count BIGINT, "
                "latitude DOUBLE, longitude DOUBLE, categories ARRAY<STRING>, price STRING, phone STRING, "
                "address STRING, is_closed BOOLEAN, updated_at TIMESTAMP",
    "search_responses": "request_id BIGINT, run_id BIGINT, feature_index BIGINT, request_latitude DOUBLE, "
                        "request_longitude DOUBLE, radius_m INT, result_limit INT, attempt INT, "
                        "fetched_at TIMESTAMP, http_status INT, body STRING",
    "incubator_sheet": "organization STRING, street_address STRING, postal_code STRING, city STRING, "
                       "program_type STRING, sector STRING, website STRING, phone STRING, description STRING, "
                       "year_founded STRING",
    "gazetteer": "address STRING, latitude DOUBLE, longitude DOUBLE, priority INT, source STRING",
    "catalog_responses": "request_id BIGINT, endpoint STRING, package_id STRING, resource_id STRING, "
                         "page_offset INT, fetched_at TIMESTAMP, http_status INT, body STRING",
}
