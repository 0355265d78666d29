"""Daily price-return job over stored market API responses.

Steps: set failed responses aside; unwrap the latest asset listing and take
the first fifty assets ranked within the top fifty; unwrap their daily
histories (a broadcast semi join against at most fifty ids, done before any
shuffle); pick one price per asset and day; compute day, week and month
changes; write one snapshot partition per run date and one headered price
file per asset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import markets as ops
from tessera.session import run_dir, stage, use_utc
from tessera.sources.files import read_csv, write_csv, write_parquet, write_snapshot
from tessera.sources.schemas import API_RESPONSE_SCHEMA, table_path

TOP_N = 50


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(API_RESPONSE_SCHEMA).parquet(path)


def _responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_responses(spark, table_path(sf_dir, "api_responses"))


def run_price_snapshot(spark: SparkSession, responses: DataFrame, root: str,
                       as_of: dt.date | None = None, n: int = TOP_N) -> DataFrame:
    """Whole daily job; returns the snapshot rows written for ``as_of``.

    ``as_of`` defaults to the UTC date of the latest listing. Rerunning for the
    same date replaces only that date's partition.
    """
    use_utc(spark)
    write_parquet(ops.response_rejects(responses), f"{root}/rejects")
    latest = stage(ops.latest_listing(responses), "latest-listing")
    top = ops.top_ranked(ops.unwrap_listing(latest, dedupe=False), n)
    if as_of is None:
        found = latest.select(F.to_date("requested_at")).first()
        as_of = found[0] if found else dt.date.today()
    # At most ``n`` ids: a bounded broadcast, applied before any body is parsed.
    top_ids = top.select(F.col("id").alias("asset_id"))
    history = ops.unwrap_history(responses, dedupe=False, assets=F.broadcast(top_ids))
    daily = stage(ops.daily_prices(history), "daily-prices")
    write_csv(daily.repartition("asset_id"), f"{root}/prices", partition_by=["asset_id"])
    snapshot = ops.period_returns(daily).select(
        "Asset", "Value", "Day", "Week", "Month")
    path = write_snapshot(snapshot, f"{root}/snapshots", as_of)
    return spark.read.parquet(path).select(
        F.lit(as_of).cast("date").alias("snapshot_date"), "Asset", "Value", "Day", "Week", "Month")


# --- queries over a folder of tables -------------------------------------------------

def api_response_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses with a failed status or an unusable body."""
    return ops.response_rejects(_responses(spark, sf_dir))


def price_history_unwrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per daily-history entry of successful responses."""
    return ops.unwrap_history(_responses(spark, sf_dir))


def asset_listing_unwrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One typed row per listed asset of successful listing responses."""
    return ops.unwrap_listing(_responses(spark, sf_dir))


def top_ranked_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First fifty assets ranked within the top fifty, from the latest listing."""
    latest = ops.latest_listing(_responses(spark, sf_dir))
    return ops.top_ranked(ops.unwrap_listing(latest, dedupe=False), TOP_N)


def asset_daily_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One price per asset and UTC day."""
    return ops.daily_prices(ops.unwrap_history(_responses(spark, sf_dir), dedupe=False))


def asset_period_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest price and day, week and month changes per asset."""
    daily = ops.daily_prices(ops.unwrap_history(_responses(spark, sf_dir), dedupe=False))
    return ops.period_returns(daily)


def price_returns_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job into a fresh folder and return the written snapshot."""
    return run_price_snapshot(spark, _responses(spark, sf_dir), run_dir(spark, "price-returns"))


def asset_prices_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily prices pivoted to one column per date, written as CSV, read back to long form."""
    daily = ops.daily_prices(ops.unwrap_history(_responses(spark, sf_dir), dedupe=False))
    path = run_dir(spark, "prices-wide")
    write_csv(ops.to_wide(daily), path)
    wide = read_csv(spark, path, infer=False)
    return ops.from_wide(wide)


# --- the same results as DuckDB SQL, over a view named ``api_responses`` --------------------------

_OK_BODY = "json_valid(body) AND json_type(body, '$.data') = 'ARRAY'"

API_RESPONSE_REJECTS_SQL = """
SELECT DISTINCT response_id, endpoint, timezone('UTC', requested_at) AS requested_at, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'body' END AS reason
FROM api_responses
WHERE status <> 200 OR body IS NULL OR NOT json_valid(body)
   OR json_type(body, '$.data') IS DISTINCT FROM 'ARRAY'
"""

PRICE_HISTORY_ENTRIES_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, endpoint, requested_at, body
  FROM api_responses
  WHERE status = 200 AND regexp_matches(endpoint, '^assets/([^/]+)/history\\?interval=d1$')
    AND {_OK_BODY}),
e AS (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i FROM r)
SELECT response_id, regexp_extract(endpoint, '^assets/([^/]+)/history', 1) AS asset_id,
       timezone('UTC', requested_at) AS requested_at, CAST(i AS INTEGER) AS position,
       TRY_CAST(json_extract_string(body, '$.data[' || i || '].time') AS BIGINT) AS time_ms,
       TRY_CAST(json_extract_string(body, '$.data[' || i || '].priceUsd') AS DECIMAL(38,18)) AS price_usd
FROM e
"""

LISTED_ASSETS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, requested_at, body
  FROM api_responses WHERE status = 200 AND endpoint = 'assets' AND {_OK_BODY}),
e AS (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i FROM r),
f AS (SELECT response_id, timezone('UTC', requested_at) AS requested_at, CAST(i AS INTEGER) AS position,
             json_extract_string(body, '$.data[' || i || '].id') AS id,
             json_extract_string(body, '$.data[' || i || '].rank') AS rank_text,
             json_extract_string(body, '$.data[' || i || '].symbol') AS symbol,
             json_extract_string(body, '$.data[' || i || '].name') AS name,
             json_extract_string(body, '$.data[' || i || '].priceUsd') AS price_text
      FROM e)
SELECT response_id, requested_at, position, id,
       CASE WHEN regexp_matches(rank_text, '^-?[0-9]+$') THEN TRY_CAST(rank_text AS INTEGER) END AS rank,
       symbol, name, TRY_CAST(price_text AS DECIMAL(38,18)) AS price_usd
FROM f
"""

TOP_RANKED_ASSETS_SQL = f"""
WITH l AS ({LISTED_ASSETS_SQL}),
latest AS (SELECT response_id FROM l ORDER BY requested_at DESC, response_id DESC LIMIT 1)
SELECT position, id, rank FROM l
WHERE response_id = (SELECT response_id FROM latest) AND rank IS NOT NULL AND rank <= 50
ORDER BY position LIMIT 50
"""

ASSET_DAILY_PRICES_SQL = f"""
WITH h AS ({PRICE_HISTORY_ENTRIES_SQL}),
d AS (SELECT asset_id, CAST(epoch_ms(time_ms) AS DATE) AS day, price_usd, requested_at,
             response_id, position
      FROM h WHERE price_usd IS NOT NULL AND time_ms IS NOT NULL)
SELECT asset_id, day, CAST(round(price_usd, 3) AS DOUBLE) AS price FROM d
QUALIFY row_number() OVER (PARTITION BY asset_id, day
                           ORDER BY requested_at DESC, response_id DESC, position DESC) = 1
"""

_INITCAP = ("array_to_string(list_transform(string_split(asset_id, ' '), "
            "lambda w: upper(w[1]) || lower(w[2:])), ' ')")

ASSET_PERIOD_RETURNS_SQL = f"""
WITH d AS ({ASSET_DAILY_PRICES_SQL}),
r AS (SELECT asset_id, price, row_number() OVER w AS rn,
             lead(price, 1) OVER w AS p1, lead(price, 6) OVER w AS p6, lead(price, 28) OVER w AS p28
      FROM d WINDOW w AS (PARTITION BY asset_id ORDER BY day DESC))
SELECT {_INITCAP} AS Asset, price AS Value,
       CASE WHEN p1 <> 0 THEN round((price - p1) / p1 * 100, 2) END AS Day,
       CASE WHEN p6 <> 0 THEN round((price - p6) / p6 * 100, 2) END AS Week,
       CASE WHEN p28 <> 0 THEN round((price - p28) / p28 * 100, 2) END AS Month
FROM r WHERE rn = 1
"""

PRICE_RETURNS_SNAPSHOT_SQL = f"""
WITH l AS ({LISTED_ASSETS_SQL}),
top AS ({TOP_RANKED_ASSETS_SQL}),
d AS ({ASSET_DAILY_PRICES_SQL}),
r AS (SELECT asset_id, price, row_number() OVER w AS rn,
             lead(price, 1) OVER w AS p1, lead(price, 6) OVER w AS p6, lead(price, 28) OVER w AS p28
      FROM d WHERE asset_id IN (SELECT id FROM top)
      WINDOW w AS (PARTITION BY asset_id ORDER BY day DESC))
SELECT (SELECT CAST(requested_at AS DATE) FROM l
        ORDER BY requested_at DESC, response_id DESC LIMIT 1) AS snapshot_date,
       {_INITCAP} AS Asset, price AS Value,
       CASE WHEN p1 <> 0 THEN round((price - p1) / p1 * 100, 2) END AS Day,
       CASE WHEN p6 <> 0 THEN round((price - p6) / p6 * 100, 2) END AS Week,
       CASE WHEN p28 <> 0 THEN round((price - p28) / p28 * 100, 2) END AS Month
FROM r WHERE rn = 1
"""
