"""Cleaning jobs for scraped film lists and nested product feeds.

Everything here is a projection or an explode: no shuffle, and every
expression runs in the JVM inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (clean_text, flatten_json_list, format_price, int_or_zero,
                                    parse_grouped_number, shorten, split_credits, start_year)

CLEAN_FILM_SCHEMA = (
    "movies STRING, year STRING, genre STRING, rating STRING, one_line STRING, "
    "directors STRING, stars STRING, votes DOUBLE, runtime INT, gross STRING")


def clean_films(films: DataFrame) -> DataFrame:
    """Typed, cleaned film rows; one per input row, repeats kept.

    year: the first year of the run, digits only; genre, one_line, gross:
    white space stripped and inner line feeds removed; directors and stars
    split from the credits; votes as a double; runtime as an integer, 0 when
    missing. movies and rating are copied.
    """
    credits = split_credits("stars")
    return films.select(
        "movies",
        start_year("year").alias("year"),
        clean_text("genre").alias("genre"),
        "rating",
        clean_text("one_line").alias("one_line"),
        credits["directors"].alias("directors"),
        credits["stars"].alias("stars"),
        parse_grouped_number("votes").alias("votes"),
        int_or_zero("runtime").alias("runtime"),
        clean_text("gross").alias("gross"),
    )


def normalize_bundles(pages: DataFrame) -> DataFrame:
    """One row per bundle: page_id, bundle_pos, name, products.

    Feeds put the product list under ``Product`` or ``Products``; both are read
    as ``products``. The bundle's ``Type`` is dropped.
    """
    return (pages.select("page_id", F.posexplode("bundles").alias("bundle_pos", "b"))
            .select("page_id", F.col("bundle_pos").cast("int"), F.col("b.Name").alias("name"),
                    F.coalesce(F.col("b.Products"), F.col("b.Product")).alias("products")))


def _has_products(c: str = "products") -> F.Column:
    return F.coalesce(F.size(c) > 0, F.lit(False))


def missing_products(bundles: DataFrame) -> DataFrame:
    """Named bundles whose product list is missing or empty, each with its own name."""
    return (bundles.where(F.col("name").isNotNull() & ~_has_products())
            .select("page_id", "bundle_pos", "name"))


def pick_products(bundles: DataFrame) -> DataFrame:
    """One product per complete bundle: the only one, or the second of several."""
    complete = bundles.where(F.col("name").isNotNull() & _has_products())
    pick = F.get("products", F.when(F.size("products") == 1, 0).otherwise(1))
    return complete.select(
        "page_id", "bundle_pos", pick["Name"].alias("name"), pick["Barcode"].alias("barcode"),
        pick["Price"].alias("price"), pick["IsInStock"].alias("is_in_stock"))


def in_stock(picks: DataFrame, name_chars: int = 30) -> DataFrame:
    """(id, name, price) for picks flagged in stock: short name, price with one decimal."""
    return (picks.where(F.coalesce(F.col("is_in_stock"), F.lit(False)))
            .select(F.col("barcode").alias("id"), shorten("name", name_chars).alias("name"),
                    format_price("price").alias("price")))


def unavailable(picks: DataFrame, name_chars: int = 30) -> DataFrame:
    """(id, name) for picks whose stock flag is false or unknown."""
    return (picks.where(~F.coalesce(F.col("is_in_stock"), F.lit(False)))
            .select(F.col("barcode").alias("id"), shorten("name", name_chars).alias("name")))


def stock_report(picks: DataFrame, name_chars: int = 30) -> tuple[DataFrame, DataFrame]:
    """(in stock, unavailable): together they cover every pick exactly once."""
    return in_stock(picks, name_chars), unavailable(picks, name_chars)


def breadcrumb(product: str) -> F.Column:
    """Home, department, category and subcategory of a product."""
    attrs = F.col(f"{product}.AdditionalAttributes")
    return F.array(F.lit("Home"),
                   flatten_json_list(attrs["piesdepartmentnamesjson"]),
                   flatten_json_list(attrs["piescategorynamesjson"]),
                   flatten_json_list(attrs["piessubcategorynamesjson"]))


def product_breadcrumbs(bundles: DataFrame) -> DataFrame:
    """One row per listed product with its bundle's name and a four-step breadcrumb."""
    return (bundles.select("page_id", "bundle_pos", "name",
                           F.posexplode("products").alias("product_pos", "p"))
            .select("page_id", "bundle_pos", F.col("product_pos").cast("int"),
                    F.col("name").alias("products"), breadcrumb("p").alias("breadcrumb")))


CATALOG_SCHEMA = (
    "barcode STRING, name STRING, price DOUBLE, is_in_stock BOOLEAN, breadcrumb ARRAY<STRING>, "
    "page_id BIGINT, bundle_pos INT, product_pos INT, first_seen TIMESTAMP, last_seen TIMESTAMP")


def catalog_listings(pages: DataFrame) -> DataFrame:
    """Every listed product with a barcode, in the columns of the catalogue."""
    bundles = pages.select("page_id", "requested_at", F.posexplode("bundles").alias("bundle_pos", "b"))
    products = bundles.select("page_id", "requested_at", "bundle_pos", F.posexplode(
        F.coalesce("b.Products", "b.Product")).alias("product_pos", "p"))
    return products.where("p.Barcode IS NOT NULL").select(
        F.col("p.Barcode").alias("barcode"), F.col("p.Name").alias("name"), F.col("p.Price").alias("price"),
        F.col("p.IsInStock").alias("is_in_stock"), breadcrumb("p").alias("breadcrumb"), "page_id", "bundle_pos",
        "product_pos", F.col("requested_at").alias("first_seen"), F.col("requested_at").alias("last_seen"))


def merge_catalog(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per barcode: its newest listing, and when it was first and last seen.

    The order of merging does not matter, nor does merging a page twice.
    """
    newest = ["last_seen", "page_id", "bundle_pos", "product_pos"]
    rows = catalog.unionByName(listings)
    others = [c for c in catalog.columns if c not in ("barcode", "first_seen")]
    return (rows.groupBy("barcode").agg(F.max_by(F.struct(*others), F.struct(*newest)).alias("_new"),
                                        F.min("first_seen").alias("first_seen"))
            .select("barcode", "_new.*", "first_seen").select(*catalog.columns))
