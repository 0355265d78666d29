import datetime as dt
import json
from decimal import Decimal

import pytest
from helpers import assert_same_rows, duck_rows, normalized
from pyspark.sql import functions as F

from tessera.functions.dates import utc_day
from tessera.operators import markets as ops
from tessera.plans import price_returns as plan

RESP = "response_id BIGINT, endpoint STRING, requested_at TIMESTAMP, status INT, body STRING"


def _history_response(rid, asset, entries, at=dt.datetime(2024, 3, 1)):
    body = json.dumps({"data": [{"priceUsd": p, "time": t} for t, p in entries]})
    return (rid, f"assets/{asset}/history?interval=d1", at, 200, body)


def test_utc_day_rounds_down(spark):
    df = spark.createDataFrame([(1704153599999,), (1704153600000,)], "ms BIGINT")
    assert [r.d for r in df.select(utc_day("ms").alias("d")).collect()] == [
        dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_daily_price_last_in_payload_wins(spark):
    day = 1704067200000
    rows = [_history_response(1, "a", [(day, "1.0"), (day + 5, "2.34567"), (day + 9, None)])]
    hist = ops.unwrap_history(spark.createDataFrame(rows, RESP))
    out = ops.daily_prices(hist).collect()
    assert [(r.asset_id, r.price) for r in out] == [("a", 2.346)]


def test_later_response_wins_a_day(spark):
    day = 1704067200000
    rows = [_history_response(1, "a", [(day, "5")], at=dt.datetime(2024, 3, 2)),
            _history_response(2, "a", [(day, "7")], at=dt.datetime(2024, 3, 1))]
    out = ops.daily_prices(ops.unwrap_history(spark.createDataFrame(rows, RESP))).collect()
    assert [r.price for r in out] == [5.0]


def test_period_returns_fixture(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), float(101 + i)) for i in range(30)]
    daily = spark.createDataFrame([("alpha-coin", d, p) for d, p in days], "asset_id STRING, day DATE, price DOUBLE")
    r = ops.period_returns(daily).collect()[0]
    assert (r.Asset, r.Value, r.Day, r.Week, r.Month) == ("Alpha-coin", 130.0, 0.78, 4.84, 27.45)
    short = daily.where(F.col("day") >= dt.date(2024, 1, 3))
    assert ops.period_returns(short).collect()[0].Month is None


def test_zero_base_gives_null(spark):
    daily = spark.createDataFrame([("a", dt.date(2024, 1, 1), 0.0), ("a", dt.date(2024, 1, 2), 3.0)],
                                  "asset_id STRING, day DATE, price DOUBLE")
    assert ops.period_returns(daily).collect()[0].Day is None


def test_top_ranked_in_payload_order(spark):
    recs = [{"id": "r1", "rank": "2"}, {"id": "r2", "rank": None}, {"id": "r3", "rank": 9},
            {"id": "r4", "rank": "1"}, {"id": "r5", "rank": "2"}]
    body = json.dumps({"data": recs})
    listing = ops.unwrap_listing(spark.createDataFrame([(1, "assets", dt.datetime(2024, 1, 1), 200, body)], RESP))
    assert [r.id for r in ops.top_ranked(listing, 2).collect()] == ["r1", "r4"]


def test_listing_decodes_quoted_and_bad_values(spark):
    recs = [{"id": "a", "rank": "1", "priceUsd": "0.49"}, {"id": "b", "rank": "n/a", "priceUsd": "NaN"},
            {"id": "c", "rank": 3, "priceUsd": ""}]
    body = json.dumps({"data": recs})
    out = ops.unwrap_listing(spark.createDataFrame([(1, "assets", dt.datetime(2024, 1, 1), 200, body)], RESP)).collect()
    assert [(r.id, r.rank, r.price_usd) for r in out] == [
        ("a", 1, Decimal("0.49")), ("b", None, None), ("c", 3, None)]


def test_rejects_reasons(spark):
    rows = [(1, "assets", dt.datetime(2024, 1, 1), 500, '{"error":"x"}'),
            (2, "assets", dt.datetime(2024, 1, 1), 200, None),
            (3, "assets", dt.datetime(2024, 1, 1), 200, "{not json"),
            (4, "assets", dt.datetime(2024, 1, 1), 200, '{"data": []}'),
            (5, "assets", dt.datetime(2024, 1, 1), 200, '{"other": 1}'),
            (5, "assets", dt.datetime(2024, 1, 1), 200, '{"other": 1}')]
    out = ops.response_rejects(spark.createDataFrame(rows, RESP)).collect()
    assert sorted((r.response_id, r.reason) for r in out) == [(1, "status"), (2, "body"), (3, "body"), (5, "body")]


def test_wide_round_trip(spark):
    daily = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.5), ("a", dt.date(2024, 1, 2), 2.0),
                                   ("b", dt.date(2024, 1, 2), 3.25)], "asset_id STRING, day DATE, price DOUBLE")
    wide = ops.to_wide(daily)
    assert wide.count() == 2 and len(wide.columns) == 3
    assert normalized(ops.from_wide(wide).collect()) == normalized(daily.collect())


@pytest.mark.parametrize("query, sql", [
    (plan.api_response_rejects, plan.API_RESPONSE_REJECTS_SQL),
    (plan.price_history_unwrap, plan.PRICE_HISTORY_ENTRIES_SQL),
    (plan.asset_listing_unwrap, plan.LISTED_ASSETS_SQL),
    (plan.top_ranked_assets, plan.TOP_RANKED_ASSETS_SQL),
    (plan.asset_daily_prices, plan.ASSET_DAILY_PRICES_SQL),
    (plan.asset_period_returns, plan.ASSET_PERIOD_RETURNS_SQL),
    (plan.price_returns_snapshot, plan.PRICE_RETURNS_SNAPSHOT_SQL),
])
def test_market_queries_match_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sql, sf)


def test_wide_query_round_trips_daily_prices(spark, sf):
    got = normalized(plan.asset_prices_wide(spark, sf).collect())
    want = normalized(duck_rows(plan.ASSET_DAILY_PRICES_SQL, sf))
    assert got == want


def test_snapshot_rerun_replaces_only_its_date(spark, sf, tmp_path):
    responses = plan.read_responses(spark, f"{sf}/api_responses.parquet")
    root = str(tmp_path / "snap")
    first = plan.run_price_snapshot(spark, responses, root, as_of=dt.date(2024, 1, 1)).count()
    plan.run_price_snapshot(spark, responses, root, as_of=dt.date(2024, 1, 2))
    plan.run_price_snapshot(spark, responses, root, as_of=dt.date(2024, 1, 2))
    counts = dict(spark.read.parquet(f"{root}/snapshots").groupBy("snapshot_date").count().collect())
    assert counts == {dt.date(2024, 1, 1): first, dt.date(2024, 1, 2): first}
    assert spark.read.parquet(f"{root}/rejects").count() == len(duck_rows(plan.API_RESPONSE_REJECTS_SQL, sf))
    per_asset = spark.read.option("header", True).csv(f"{root}/prices")
    assert per_asset.select("asset_id").distinct().count() == first


def test_top_ranked_ignores_a_stored_copy(spark):
    recs = [{"id": f"a{i}", "rank": str(i + 1)} for i in range(3)]
    body = json.dumps({"data": recs})
    row = (9, "assets", dt.datetime(2024, 1, 1), 200, body)
    listing = ops.unwrap_listing(ops.latest_listing(spark.createDataFrame([row, row], RESP)), dedupe=False)
    assert [r.id for r in ops.top_ranked(listing, 2).collect()] == ["a0", "a1"]


def test_an_empty_latest_listing_counts(spark, tmp_path):
    old = json.dumps({"data": [{"id": "a", "rank": "1"}]})
    history = json.dumps({"data": [{"priceUsd": "2", "time": 1704067200000}]})
    rows = [(1, "assets", dt.datetime(2024, 1, 1), 200, old),
            (2, "assets/a/history?interval=d1", dt.datetime(2024, 1, 1), 200, history)]
    day, root = dt.date(2024, 1, 2), str(tmp_path / "daily")
    assert plan.run_price_snapshot(spark, spark.createDataFrame(rows, RESP), root, as_of=day).count() == 1
    rows.append((3, "assets", dt.datetime(2024, 1, 2), 200, '{"data": []}'))
    assert plan.run_price_snapshot(spark, spark.createDataFrame(rows, RESP), root, as_of=day).count() == 0


def test_every_response_lands_in_one_place(spark):
    # Made-up bodies: mixed elements, single quotes, text after the value.
    bodies = ['{"data": [{"priceUsd": "1"}, 5, null, {"priceUsd": 2}]}', "{'data': [1]}", '{"data": [1]} rest', None,
              '{"data": [1]}, {"data": [2]}']
    df = spark.createDataFrame(list(enumerate(bodies)), "n INT, raw STRING").selectExpr("n", "raw", "201 AS code")
    items, rejects = ops.unwrap_responses(df, "STRUCT<priceUsd: STRING>", body="raw", status="code", keep=["n"], ok_status=201)
    assert [(r.n, r.position, r.item and r.item.priceUsd) for r in items.orderBy("n", "position").collect()] == [
        (0, 0, "1"), (0, 1, None), (0, 2, None), (0, 3, "2")]
    assert rejects.count() == 1 and rejects.columns == ["code", "reason"]
    assert ops.response_rejects(df, "raw", "code", 201, key="n").count() == 4


def test_from_wide_reads_asset_by_position(spark):
    wide = spark.createDataFrame([("a", 1.5, None)], "Date STRING, `2024-01-01` DOUBLE, `2024-01-02` DOUBLE")
    assert [tuple(r) for r in ops.from_wide(wide).collect()] == [("a", dt.date(2024, 1, 1), 1.5)]


def test_generic_unwrap_returns_items_and_rejects(spark):
    rows = [(1, "x", dt.datetime(2024, 1, 1), 200, '{"data": [{"a": "1"}, {"a": "2"}]}'),
            (2, "x", dt.datetime(2024, 1, 1), 404, '{"error": "none"}'),
            (3, "x", dt.datetime(2024, 1, 1), 200, '{"data": null}')]
    items, rejects = ops.unwrap_responses(spark.createDataFrame(rows, RESP), "STRUCT<a: STRING>",
                                          keep=["response_id"])
    assert sorted((r.response_id, r.position, r.item.a) for r in items.collect()) == [(1, 0, "1"), (1, 1, "2")]
    assert sorted((r.response_id, r.reason) for r in rejects.collect()) == [(2, "status"), (3, "body")]
