"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["incidents", "asset_messages", "api_responses", "films", "product_pages",
          "tagged_posts", "flower_samples", "route_stops", "taxi_trips", "events"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck_rows(sql, folder))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def output_rows(df, node: str) -> int:
    """Rows made by the plan nodes whose name starts with ``node``, after ``df`` was collected."""
    def total(plan) -> int:
        name = plan.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            return total(plan.executedPlan())
        if name.endswith("QueryStage"):
            return total(plan.plan())
        own = plan.metrics().apply("numOutputRows").value() if name.startswith(node) else 0
        return own + sum(total(plan.children().apply(i)) for i in range(plan.children().size()))

    return total(df._jdf.queryExecution().executedPlan())
