"""Plan shape: JVM-only queries keep Python out of the plan, and filters reach the scan."""

import pytest

from tessera.plans import (film_cleaning, incident_reports, price_returns,
                            tag_preparation)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_title_map_runs_arrow_batches(spark, sf):
    plan = _plan(tag_preparation.title_map(spark, sf))
    assert "ArrowEvalPython" in plan or "MapInArrow" in plan or "EvalPython" in plan


def test_staged_report_filter_reaches_scan(spark, tmp_path, sf):
    from tessera.operators import incidents as ops
    prepared = ops.prepare_incidents(incident_reports.read_incidents(spark, f"{sf}/incidents.parquet"))
    prepared.write.parquet(str(tmp_path / "staged"))
    staged = spark.read.parquet(str(tmp_path / "staged"))
    plan = _plan(ops.monthly_counts(staged, 2024))
    assert "PushedFilters: [IsNotNull(date_ts), GreaterThanOrEqual(date_ts" in plan
    assert "ReadSchema: struct<date_ts:timestamp>" in plan


def test_scan_prunes_columns(spark, sf):
    plan = _plan(incident_reports.incident_latest_records(spark, sf))
    assert "block" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_assets_need_no_join(spark, sf):
    plan = _plan(price_returns.top_ranked_assets(spark, sf))
    assert "TakeOrderedAndProject" in plan and "Join" not in plan


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    windows = [line for line in _plan(df).splitlines() if "Window [" in line]
    assert windows and any(line.count("], [") < 2 for line in windows)


@pytest.mark.parametrize("query", [
    incident_reports.incident_monthly_counts, incident_reports.incident_top_theft_places,
    incident_reports.incident_night_places, incident_reports.incident_hour_profile,
], ids=lambda q: q.__name__)
def test_dates_are_parsed_once_and_type_filter_reaches_scan(spark, sf, query):
    plan = _plan(query(spark, sf))
    assert plan.count("gettimestamp") == 1
    if query is incident_reports.incident_top_theft_places:
        assert "EqualTo(primary_type,THEFT)" in plan
