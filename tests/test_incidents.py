import datetime as dt

import pytest
from helpers import assert_same_rows, duck_rows

from tessera.operators import incidents as ops
from tessera.operators.relational import append_distinct, sanitize_columns
from tessera.plans import incident_reports as plan


def _raw(spark, rows):
    cols = "id BIGINT, case_number STRING, date STRING, primary_type STRING, " \
           "location_description STRING, arrest BOOLEAN, year INT"
    return spark.createDataFrame(rows, cols)


def test_prepare_parses_and_shifts(spark):
    df = _raw(spark, [
        (1, "A", "02/29/2020 11:05:00 PM", "THEFT", "STREET", True, 2020),
        (2, "B", "01/02/2020 12:30:00 AM", "THEFT", None, False, 2020),
        (3, "C", None, "THEFT", "STREET ", None, 2020),
        (4, "D", "not a date", "theft", "street", True, 2020),
        (5, "E", "06/01/2018 25:10:00 PM", "BATTERY", "STREET", True, 2018),
    ])
    got = {r.id: r for r in ops.prepare_incidents(df).collect()}
    assert got[1].date_ts == dt.datetime(2023, 2, 28, 23, 5)
    assert got[2].date_ts == dt.datetime(2023, 1, 2, 0, 30)
    assert got[3].date_ts is None and got[4].date_ts is None and got[5].date_ts is None
    assert got[1].Year == 2023
    assert got[3].Location_Description == "STREET " and got[4].Primary_Type == "theft"
    assert got[3].Arrest_Flag is None


def test_night_band_keeps_both_edge_hours(spark):
    df = _raw(spark, [(i, "x", f"01/01/2020 {t}", "T", "P", False, 2020)
                      for i, t in enumerate(["09:59:00 PM", "10:00:00 PM", "04:59:59 AM", "05:00:00 AM"])])
    out = ops.night_counts(ops.prepare_incidents(df)).collect()
    assert [(r.Location_Description, r.TotalCrimes) for r in out] == [("P", 2)]


def test_monthly_counts_pool_six_years(spark):
    df = _raw(spark, [(i, "x", f"01/15/{y} 10:00:00 AM", "T", "P", False, y)
                      for i, y in enumerate(range(2015, 2023))])
    out = ops.monthly_counts(ops.prepare_incidents(df), as_of_year=2024).collect()
    assert [(r.Month, r.TotalCrimes) for r in out] == [(1, 6)]


def test_top_places_ties_share_rank(spark):
    rows, i = [], 0
    for place, n in [("A", 5), ("B", 3), ("C", 3), ("D", 1)]:
        for _ in range(n):
            rows.append((i, "x", "03/01/2020 10:00:00 AM", "THEFT", place, False, 2020))
            i += 1
    out = ops.top_places_per_year(ops.prepare_incidents(_raw(spark, rows)), 2024, k=2).collect()
    assert sorted((r.Location_Description, r.Rank) for r in out) == [("A", 1), ("B", 2), ("C", 2)]


def test_arrests_use_shifted_years(spark):
    rows = [(i, "x", f"06/01/{y} 10:00:00 AM", "T", "P", True, y)
            for i, y in enumerate([2012, 2013, 2016, 2017])]
    out = ops.flagged_counts(ops.prepare_incidents(_raw(spark, rows))).collect()
    assert [(r.Primary_Type, r.TotalArrests) for r in out] == [("T", 2)]


def test_arrest_rates_keep_types_without_arrests(spark):
    rows = [(1, "x", "06/01/2014 10:00:00 AM", "T", "P", True, 2014),
            (2, "x", "06/01/2014 10:00:00 AM", "T", "P", None, 2014),
            (3, "x", "06/01/2014 10:00:00 AM", "U", "P", False, 2014)]
    out = {r.Primary_Type: r for r in ops.flag_rates(ops.prepare_incidents(_raw(spark, rows))).collect()}
    assert (out["T"].TotalCrimes, out["T"].TotalArrests, out["T"].ArrestRate) == (2, 1, 0.5)
    assert (out["U"].TotalArrests, out["U"].ArrestRate) == (0, 0.0)


def test_latest_records_prefers_parseable_latest(spark):
    df = spark.createDataFrame([
        (1, "a", "01/01/2020 10:00:00 AM"), (1, "b", "01/01/2021 10:00:00 AM"),
        (1, "c", "garbage"), (2, "d", None), (2, "e", "01/01/2019 01:00:00 PM"),
        (3, "f", None)], "id BIGINT, case_number STRING, updated_on STRING")
    got = {r.id: r.case_number for r in ops.latest_records(df).collect()}
    assert got == {1: "b", 2: "e", 3: "f"}


def test_sanitize_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["Case No.", "Beat/Ward"])
    assert sanitize_columns(df).columns == ["Case_No", "Beat_Ward"]
    with pytest.raises(ValueError):
        sanitize_columns(spark.createDataFrame([(1, 2)], ["a b", "a_b"]))


def test_append_distinct(spark):
    existing = spark.createDataFrame([(1, 10)], "k INT, v INT")
    incoming = spark.createDataFrame([(1, 10), (1, 11)], "k INT, v INT")
    assert sorted(tuple(r) for r in append_distinct(existing, incoming).collect()) == [(1, 10), (1, 11)]


@pytest.mark.parametrize("query, sql", [
    (plan.incident_prepare, plan.PREPARED_INCIDENTS_SQL),
    (plan.incident_monthly_counts, plan.MONTHLY_COUNTS_SQL),
    (plan.incident_top_theft_places, plan.TOP_THEFT_PLACES_SQL),
    (plan.incident_yearly_counts, plan.YEARLY_COUNTS_SQL),
    (plan.incident_night_places, plan.NIGHT_PLACES_SQL),
    (plan.incident_arrests_by_type, plan.ARRESTS_BY_TYPE_SQL),
    (plan.incident_arrest_rates, plan.ARREST_RATES_SQL),
    (plan.incident_hour_profile, plan.HOUR_PROFILE_SQL),
    (plan.incident_shift_sql, plan.SHIFTED_DATES_SQL),
    (plan.incident_distinct_rows, plan.DISTINCT_INCIDENT_ROWS_SQL),
    (plan.incident_raw_copy, plan.RAW_INCIDENTS_SQL),
    (plan.incident_case_reexports, plan.CASE_REEXPORTS_SQL),
])
def test_incident_queries_match_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sql, sf)


def test_distinct_cases_within_five_percent(spark, sf):
    exact = dict(duck_rows(
        "SELECT CAST(year(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR) AS INTEGER) y,"
        " count(DISTINCT case_number) FROM incidents"
        " WHERE try_strptime(date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL GROUP BY 1", sf))
    got = {r.Year: r.DistinctCases for r in plan.incident_distinct_cases_by_year_approx(spark, sf).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


def test_latest_records_one_per_id(spark, sf):
    out = plan.incident_latest_records(spark, sf)
    n_ids = duck_rows("SELECT count(DISTINCT id) FROM incidents", sf)[0][0]
    assert out.count() == n_ids == out.select("id").distinct().count()


def test_publish_then_load_twice(spark, sf):
    published = {r.report: r.row_count for r in plan.incident_reports_publish(spark, sf).collect()}
    expected = dict(duck_rows(plan.REPORT_ROW_COUNTS_SQL, sf))
    assert published == expected
    loaded = {r.table_name: r.row_count for r in plan.incident_reports_load(spark, sf).collect()}
    assert loaded == expected


def test_failed_publication_leaves_no_marker(spark, tmp_path):
    good = spark.range(3).toDF("Month")
    bad = spark.range(3).selectExpr("raise_error('boom') AS x")
    root = str(tmp_path / "reports")
    with pytest.raises(Exception):
        plan.publish_reports(spark, {"question1_output": good, "question2_output": bad}, root)
    manifest = plan.read_manifest(spark, root)
    assert manifest is not None and manifest["state"] == "running"
    with pytest.raises(TimeoutError):
        plan.load_reports(spark, root, "nowhere")


def test_latest_records_brute_force(spark, sf):
    got = {r.id: r.updated_on for r in plan.incident_latest_records(spark, sf).collect()}
    best = {}
    for id_, updated, _ in duck_rows(
            "SELECT id, updated_on, try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS t "
            "FROM incidents QUALIFY rank() OVER (PARTITION BY id ORDER BY t DESC NULLS LAST) = 1", sf):
        best.setdefault(id_, set()).add(updated)
    assert got.keys() == best.keys()
    assert all(got[k] in best[k] for k in got)
