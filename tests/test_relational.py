import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.dates import calendar_parts
from tessera.operators import relational as rel
from tessera.operators import routes
from tessera.operators.cleaning import stock_report

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x or 0) for x in r))


def test_upsert_replaces_even_with_null(spark):
    target = spark.createDataFrame([("a", 10), ("b", 20)], "k STRING, v INT")
    updates = spark.createDataFrame([("a", None), ("c", 30)], "k STRING, v INT")
    got = {r.k: r.v for r in rel.upsert(target, updates, ["k"]).collect()}
    assert got == {"a": None, "b": 20, "c": 30}


def test_dedupe_keep_first_and_last(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 11), ("b", 1, 5)], "k STRING, t INT, v INT")
    assert _rows(rel.dedupe_by_key(df, ["k"], ["t"], "first")) == [("a", 1, 10), ("b", 1, 5)]
    assert _rows(rel.dedupe_by_key(df, ["k"], ["t"], "last")) == [("a", 2, 11), ("b", 1, 5)]


def test_newer_upsert_ignores_older_update(spark):
    target = spark.createDataFrame([("a", 5, 1)], "k STRING, t INT, v INT")
    older = spark.createDataFrame([("a", 3, 2), ("b", 1, 7)], "k STRING, t INT, v INT")
    assert _rows(rel.upsert_newer(target, older, ["k"], ["t"])) == [("a", 5, 1), ("b", 1, 7)]


@SLOW
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 5), st.integers(0, 9)),
                min_size=1, max_size=12))
def test_upsert_is_idempotent(spark, rows):
    target = spark.createDataFrame([("a", 0, 0)], "k STRING, t INT, v INT")
    updates = rel.dedupe_by_key(spark.createDataFrame(rows, "k STRING, t INT, v INT"), ["k"], ["t", "v"], "last")
    once = rel.upsert_newer(target, updates, ["k"], ["t", "v"])
    twice = rel.upsert_newer(once, updates, ["k"], ["t", "v"])
    assert _rows(once) == _rows(twice)


def test_require_columns_names_missing(spark):
    df = spark.createDataFrame([(1,)], "a INT")
    with pytest.raises(ValueError, match="b, c"):
        rel.require_columns(df, ["a", "b", "c"])


def test_project_and_preview(spark):
    df = spark.createDataFrame([("1", "x"), ("y", "z")], "a STRING, b STRING")
    assert [r.a for r in rel.project(df, keep=["a"], casts={"a": "int"}).collect()] == [1, None]
    assert rel.preview(df, 1, order=["b"]).collect()[0].b == "x"


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 2, 28, 0, 30),)], "t TIMESTAMP")
    p = df.select(calendar_parts("t").alias("p")).first().p
    assert (p.year, p.month, p.hour) == (2023, 2, 0)


def test_read_points_files(spark, tmp_path):
    (tmp_path / "r1.txt").write_text("3\na;0;0\nb;3;0\nc;3;4\nignored;9;9\n")
    (tmp_path / "r2.txt").write_text("1\nz;5;5\n")
    pts = routes.file_stops(routes.read_stop_files(spark, str(tmp_path)))
    got = sorted((r.file.rsplit("/", 1)[-1], r.line_no, r.stop, r.x, r.y) for r in pts.collect())
    assert got == [("r1.txt", 1, "a", 0, 0), ("r1.txt", 2, "b", 3, 0), ("r1.txt", 3, "c", 3, 4),
                   ("r2.txt", 1, "z", 5, 5)]


def test_locate_stops_fails_on_unknown(spark):
    points = spark.createDataFrame([(1, "a", 0, 0)], "route_id BIGINT, stop STRING, x INT, y INT")
    tours = spark.createDataFrame([(1, 0, "a")], "route_id BIGINT, seq INT, stop STRING")
    assert routes.locate_stops(tours, points).first().x == 0
    bad = spark.createDataFrame([(1, 0, "q")], "route_id BIGINT, seq INT, stop STRING")
    with pytest.raises(Exception, match="unknown stop"):
        routes.locate_stops(bad, points).collect()


def test_stock_report_covers_every_pick_once(spark):
    picks = spark.createDataFrame([(1, 0, "n", "b1", 1.0, True), (1, 1, "m", "b2", None, None),
                                   (1, 2, "o", "b3", 2.0, False)],
                                  "page_id BIGINT, bundle_pos INT, name STRING, barcode STRING, "
                                  "price DOUBLE, is_in_stock BOOLEAN")
    ok, gone = stock_report(picks)
    assert [r.id for r in ok.collect()] == ["b1"] and sorted(r.id for r in gone.collect()) == ["b2", "b3"]


def test_create_table_once_and_external_guard(spark, tmp_path):
    from tessera.sources.tables import create_table, ensure_database, register_external
    ensure_database(spark, "tessera_test", str(tmp_path / "wh"))
    create_table(spark, "tessera_test.state", "id STRING, v INT")
    spark.sql("INSERT INTO tessera_test.state VALUES ('a', 1)")
    create_table(spark, "tessera_test.state", "id STRING, v INT")
    assert spark.table("tessera_test.state").count() == 1
    with pytest.raises(ValueError, match="managed"):
        register_external(spark, "tessera_test.state", str(tmp_path / "elsewhere"))
    spark.range(3).write.parquet(str(tmp_path / "files"))
    register_external(spark, "tessera_test.ext", str(tmp_path / "files"))
    spark.sql("DROP TABLE tessera_test.ext")
    assert spark.read.parquet(str(tmp_path / "files")).count() == 3


def test_merge_statement_text():
    from tessera.sources.jdbc import merge_statement
    sql = merge_statement("assets", "assets_staging", "id", ["id", "price", "msg_time"],
                          newer="s.msg_time > t.msg_time")
    assert sql == ("MERGE INTO assets t USING assets_staging s ON t.id = s.id "
                   "WHEN MATCHED AND (s.msg_time > t.msg_time) THEN UPDATE SET price = s.price, "
                   "msg_time = s.msg_time WHEN NOT MATCHED THEN INSERT (id, price, msg_time) "
                   "VALUES (s.id, s.price, s.msg_time)")


def test_unsupported_extension_fails_before_writing(spark, tmp_path):
    from tessera.plans.trips import ingest_trips
    with pytest.raises(ValueError, match="unsupported"):
        ingest_trips(spark, str(tmp_path / "trips.json"), "jdbc:none", "trips")
