"""Declared schemas of the raw inputs as DDL text, so no job infers types from data."""

from __future__ import annotations

INCIDENT_SCHEMA = (
    "id BIGINT, case_number STRING, date STRING, block STRING, iucr STRING, "
    "primary_type STRING, description STRING, location_description STRING, "
    "arrest BOOLEAN, domestic BOOLEAN, beat INT, district INT, ward INT, "
    "community_area INT, fbi_code STRING, x_coordinate INT, y_coordinate INT, "
    "year INT, updated_on STRING, latitude DOUBLE, longitude DOUBLE, location STRING")

MESSAGE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, msg_time TIMESTAMP, key BINARY, value BINARY")

API_RESPONSE_SCHEMA = (
    "response_id BIGINT, endpoint STRING, requested_at TIMESTAMP, status INT, body STRING")

FILM_SCHEMA = (
    "movies STRING, year STRING, genre STRING, rating STRING, one_line STRING, "
    "stars STRING, votes STRING, runtime STRING, gross STRING")

_ITEM = ("STRUCT<Name: STRING, Barcode: STRING, Price: DOUBLE, IsInStock: BOOLEAN, "
         "AdditionalAttributes: STRUCT<piesdepartmentnamesjson: STRING, "
         "piescategorynamesjson: STRING, piessubcategorynamesjson: STRING>>")
BUNDLE_TYPE = (f"ARRAY<STRUCT<Name: STRING, Type: STRING, Product: ARRAY<{_ITEM}>, "
               f"Products: ARRAY<{_ITEM}>>>")
PRODUCT_PAGE_SCHEMA = (
    f"page_id BIGINT, requested_at TIMESTAMP, category_url STRING, bundles {BUNDLE_TYPE}")

TAGGED_POST_SCHEMA = (
    "post_id STRING, tag_name STRING, tag_id BIGINT, tag_position BIGINT, title STRING")

FLOWER_SCHEMA = (
    "sample_id BIGINT, sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, "
    "petal_width DOUBLE, species STRING")

ROUTE_STOP_SCHEMA = (
    "route_id BIGINT, line_no INT, stop STRING, x INT, y INT")

TRIP_SCHEMA = (
    "vendor_id INT, pickup_at TIMESTAMP, dropoff_at TIMESTAMP, passenger_count INT, "
    "trip_distance DOUBLE, pickup_zone INT, dropoff_zone INT, payment_type INT, "
    "fare_amount DOUBLE, tip_amount DOUBLE, total_amount DOUBLE")


def table_path(folder: str, table: str) -> str:
    """Path of one table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"
