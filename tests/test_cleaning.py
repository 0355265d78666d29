import gzip
import json

import pytest
from helpers import assert_same_rows

from tessera.functions import text as T
from tessera.operators import cleaning as ops
from tessera.plans import film_cleaning as films
from tessera.plans import product_feed as feed


def _one(spark, value, expr, schema="s STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first().o


def test_clean_text(spark):
    assert _one(spark, "\n Drama,\nWar ", T.clean_text("s")) == "Drama,War"
    assert _one(spark, None, T.clean_text("s")) is None


@pytest.mark.parametrize("raw, want", [
    ("(2019)", "2019"), ("(2010–2022)", "2010"), ("(2021– )", "2021"),
    ("(2010-2022)", None), ("(I) (2019)", None), ("(2020 TV Movie)", None), (None, None)])
def test_start_year(spark, raw, want):
    assert _one(spark, raw, T.start_year("s")) == want


@pytest.mark.parametrize("raw, directors, stars", [
    ("Director:\nAda\n| Stars:\nBo, \nCy", "Ada", "Bo, Cy"),
    ("Directors: Ada, Di | Star: Bo", None, "Star: Bo"),
    ("Stars: Bo", None, None),
    ("\n", None, None),
    (None, None, None)])
def test_split_credits(spark, raw, directors, stars):
    got = _one(spark, raw, T.split_credits("s"))
    assert (got.directors, got.stars) == (directors, stars)


def test_numbers(spark):
    assert [_one(spark, v, T.parse_grouped_number("s")) for v in ["21,062", "n/a", None, "NaN", "12f"]] == [
        21062.0, None, None, None, None]
    assert [_one(spark, v, T.int_or_zero("s")) for v in ["90.9", None, "90", "x", "-2.5", "90d"]] == [90, 0, 90, 0, -2, 0]


def test_format_price_and_shorten(spark):
    prices = [12.25, 0.35, 0.25, None, float("nan"), 3.0, 1e-7]
    got = [_one(spark, p, T.format_price("s"), "s DOUBLE") for p in prices]
    assert got == ["12.3", "0.4", "0.3", "0.0", "0.0", "3.0", "0.0"]
    assert _one(spark, "x" * 40, T.shorten("s")) == "x" * 30


def test_flatten_json_list(spark):
    assert [_one(spark, v, T.flatten_json_list("s")) for v in ['["Drinks"]', '["Tea","Juice"]', "[]"]] == [
        "Drinks", "Tea,Juice", ""]


ITEM = {"Name": "p", "Barcode": "b", "Price": None, "IsInStock": True,
        "AdditionalAttributes": {"piesdepartmentnamesjson": '["Drinks"]',
                                 "piescategorynamesjson": '["Tea","Juice"]',
                                 "piessubcategorynamesjson": "[]"}}


def _pages(spark, bundles):
    from tessera.sources.schemas import PRODUCT_PAGE_SCHEMA
    import datetime as dt
    return spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "u", bundles)], PRODUCT_PAGE_SCHEMA)


def test_bundles_pick_report_and_breadcrumbs(spark):
    long_name = "n" * 40
    items = [dict(ITEM, Name=f"p{i}", Barcode=f"b{i}") for i in range(3)]
    bundles = [
        {"Name": "one", "Type": "x", "Product": None, "Products": [dict(ITEM, Name=long_name)]},
        {"Name": "three", "Type": "x", "Product": items, "Products": None},
        {"Name": "empty", "Type": "x", "Product": None, "Products": []},
        {"Name": "none", "Type": "x", "Product": None, "Products": None},
        {"Name": None, "Type": "x", "Product": None, "Products": [ITEM]},
        {"Name": "out", "Type": "x", "Product": None, "Products": [dict(ITEM, IsInStock=None, Barcode="z")]},
    ]
    b = ops.normalize_bundles(_pages(spark, bundles))
    assert sorted(r.name for r in ops.missing_products(b).collect()) == ["empty", "none"]
    picks = {r.bundle_pos: r for r in ops.pick_products(b).collect()}
    assert sorted(picks) == [0, 1, 5] and picks[1].name == "p1"
    stock = ops.in_stock(ops.pick_products(b)).collect()
    assert sorted((r.id, r.name, r.price) for r in stock) == [("b", "n" * 30, "0.0"), ("b1", "p1", "0.0")]
    assert [r.id for r in ops.unavailable(ops.pick_products(b)).collect()] == ["z"]
    crumbs = ops.product_breadcrumbs(b).where("bundle_pos = 0").first()
    assert crumbs.products == "one" and crumbs.breadcrumb == ["Home", "Drinks", "Tea,Juice", ""]


@pytest.mark.parametrize("query, sql", [
    (feed.product_missing_info, feed.MISSING_PRODUCTS_SQL),
    (feed.product_picks, feed.PICKED_PRODUCTS_SQL),
    (feed.product_unavailable, feed.UNAVAILABLE_SQL),
    (feed.product_in_stock, feed.IN_STOCK_SQL),
    (feed.product_breadcrumbs, feed.BREADCRUMBS_SQL),
    (feed.product_feed_from_table, feed.IN_STOCK_SQL),
    (films.film_cleaning_table, films.CLEAN_FILMS_SQL),
])
def test_cleaning_queries_match_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sql, sf)


def test_feed_reads_gzipped_documents(spark, tmp_path):
    doc = [{"page_id": 7, "requested_at": "2024-01-01T00:00:00Z", "category_url": "u",
            "bundles": [{"Name": "b", "Products": [dict(ITEM, Price=2.25)]}]}]
    folder = tmp_path / "pages"
    folder.mkdir()
    with gzip.open(folder / "page-7.json.gz", "wt") as fh:
        json.dump(doc, fh, indent=2)
    out = feed.run_product_feed(spark, str(folder), str(tmp_path / "out")).collect()
    assert [(r.id, r.name, r.price) for r in out] == [("b", "p", "2.3")]


def test_films_read_multiline_csv(spark, tmp_path):
    path = tmp_path / "films.csv"
    path.write_text('movies,year,genre,rating,one_line,stars,votes,runtime,gross\n'
                    '"A ""Film""",(2019),"\nDrama ",7.4,"\nPlot","\n Director:\nAda\n| \n Stars:\nBo",'
                    '"1,234",90.0,\n')
    out = films.run_film_cleaning(spark, str(path), str(tmp_path / "clean"), table="films_test").collect()
    r = out[0]
    assert (r.movies, r.year, r.genre, r.one_line, r.directors, r.stars, r.votes, r.runtime, r.gross) == (
        'A "Film"', "2019", "Drama", "Plot", "Ada", "Bo", 1234.0, 90, None)


def test_published_films_keep_empty_text(spark, tmp_path):
    path = tmp_path / "films.csv"
    path.write_text('movies,year,genre,rating,one_line,stars,votes,runtime,gross\n'
                    'A,(2019),"\n  ",7.4,x,,,,\n')
    r = films.run_film_cleaning(spark, str(path), str(tmp_path / "clean"), table="films_empty").first()
    assert r.genre == "" and r.stars is None and r.runtime == 0
    assert (tmp_path / "clean" / "csv").exists()
