"""Product feed job over scraped category pages.

Pages arrive as gzipped whole-file JSON documents (or Parquet). They are read
with the declared nested schema, so only the used fields are materialised,
and normalised once to one row per bundle, staged as Parquet so the JSON is
parsed a single time. From the bundles the job writes three headered CSV
reports: in-stock picks with short names and formatted prices, picks that
cannot be bought, and named bundles without products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning as ops
from tessera.operators.matching import similar_sets, word_set
from tessera.session import run_dir, stage, use_utc
from tessera.sources.files import read_json_documents, write_csv
from tessera.sources.schemas import PRODUCT_PAGE_SCHEMA, table_path
from tessera.sources.versioned import VersionedTable

def read_product_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages from Parquet (by extension) or from whole-file JSON documents, gzipped or not."""
    if path.rstrip("/").lower().endswith(".parquet"):
        return spark.read.schema(PRODUCT_PAGE_SCHEMA).parquet(path)
    return read_json_documents(spark, path, PRODUCT_PAGE_SCHEMA)


def run_product_feed(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Write the three reports under ``out_dir``; return the in-stock rows.

    The rows are returned from the staged bundles rather than read back from
    the CSV, which cannot keep an empty text apart from NULL.
    """
    bundles = stage(ops.normalize_bundles(read_product_pages(spark, source)), "product-bundles")
    picks = ops.pick_products(bundles)
    write_csv(ops.in_stock(picks), f"{out_dir}/in_stock")
    write_csv(ops.unavailable(picks), f"{out_dir}/unavailable")
    write_csv(ops.missing_products(bundles), f"{out_dir}/missing_products")
    return ops.in_stock(picks)


def _bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.normalize_bundles(read_product_pages(spark, table_path(sf_dir, "product_pages")))


def product_missing_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Named bundles without products."""
    return ops.missing_products(_bundles(spark, sf_dir))


def product_picks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One representative product per complete bundle."""
    return ops.pick_products(_bundles(spark, sf_dir))


def product_unavailable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Picks that cannot be bought."""
    return ops.unavailable(ops.pick_products(_bundles(spark, sf_dir)))


def product_in_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Picks in stock, as the stock report lists them."""
    return ops.in_stock(ops.pick_products(_bundles(spark, sf_dir)))


def product_breadcrumbs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per listed product with its bundle's name and breadcrumb."""
    return ops.product_breadcrumbs(_bundles(spark, sf_dir))


def product_feed_from_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole feed job over the Parquet copy of the pages."""
    return run_product_feed(spark, table_path(sf_dir, "product_pages"), run_dir(spark, "product-feed"))


def update_catalog(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Merge pages into the catalogue stored under ``root``; return the whole catalogue."""
    table = VersionedTable(spark, root, ops.CATALOG_SCHEMA)
    table.create_if_absent()
    latest = table.latest()
    table.commit(latest + 1, ops.merge_catalog(table.read(latest), ops.catalog_listings(pages)))
    return table.read().drop("bundle_pos", "product_pos")


def product_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest listing per barcode over all pages, merged into a stored catalogue."""
    use_utc(spark)
    pages = read_product_pages(spark, table_path(sf_dir, "product_pages"))
    return update_catalog(spark, pages, run_dir(spark, "product-catalog"))


# --- the same results as DuckDB SQL, over a view named ``product_pages`` -------------------------

def match_products(first: DataFrame, second: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of products of two lists (``barcode``, ``name``) whose names share ``percent`` of their words."""
    sets = [side.select(F.col("barcode").alias("id"), word_set(F.col("name")).alias("words")) for side in (first, second)]
    return similar_sets(*sets, percent).withColumnsRenamed({"a": "barcode", "b": "other_barcode"})


NORMALIZED_BUNDLES_SQL = """
SELECT page_id, CAST(i - 1 AS INTEGER) AS bundle_pos, b.Name AS name,
       coalesce(b.Products, b.Product) AS products
FROM (SELECT page_id, unnest(bundles) AS b, generate_subscripts(bundles, 1) AS i FROM product_pages)
"""

MISSING_PRODUCTS_SQL = f"""
SELECT page_id, bundle_pos, name FROM ({NORMALIZED_BUNDLES_SQL})
WHERE name IS NOT NULL AND (products IS NULL OR len(products) = 0)
"""

PICKED_PRODUCTS_SQL = f"""
WITH c AS (SELECT page_id, bundle_pos,
                  products[CASE WHEN len(products) = 1 THEN 1 ELSE 2 END] AS p
           FROM ({NORMALIZED_BUNDLES_SQL})
           WHERE name IS NOT NULL AND len(products) >= 1)
SELECT page_id, bundle_pos, p.Name AS name, p.Barcode AS barcode, p.Price AS price,
       p.IsInStock AS is_in_stock
FROM c
"""

IN_STOCK_SQL = f"""
SELECT barcode AS id, substring(name, 1, 30) AS name,
       CASE WHEN price IS NULL OR isnan(price) THEN '0.0'
            ELSE CAST(CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,9)), 1) AS DECIMAL(38,1)) AS VARCHAR)
       END AS price
FROM ({PICKED_PRODUCTS_SQL}) WHERE is_in_stock
"""

UNAVAILABLE_SQL = f"""
SELECT barcode AS id, substring(name, 1, 30) AS name
FROM ({PICKED_PRODUCTS_SQL}) WHERE NOT coalesce(is_in_stock, false)
"""

_FLAT = "regexp_replace({x}, '[\"\\[\\]]', '', 'g')"

BREADCRUMBS_SQL = f"""
WITH e AS (SELECT page_id, bundle_pos, name, unnest(products) AS p,
                  generate_subscripts(products, 1) AS j
           FROM ({NORMALIZED_BUNDLES_SQL}) WHERE len(products) > 0)
SELECT page_id, bundle_pos, CAST(j - 1 AS INTEGER) AS product_pos, name AS products,
       ['Home', {_FLAT.format(x="p.AdditionalAttributes.piesdepartmentnamesjson")},
        {_FLAT.format(x="p.AdditionalAttributes.piescategorynamesjson")},
        {_FLAT.format(x="p.AdditionalAttributes.piessubcategorynamesjson")}] AS breadcrumb
FROM e
"""

CATALOG_SQL = f"""
WITH b AS (SELECT page_id, requested_at, unnest(bundles) AS b, generate_subscripts(bundles, 1) AS i FROM product_pages),
p AS (SELECT page_id, timezone('UTC', requested_at) AS seen, i, unnest(coalesce(b.Products, b.Product)) AS p,
             generate_subscripts(coalesce(b.Products, b.Product), 1) AS j FROM b)
SELECT p.Barcode AS barcode, p.Name AS name, p.Price AS price, p.IsInStock AS is_in_stock,
       ['Home', {_FLAT.format(x="p.AdditionalAttributes.piesdepartmentnamesjson")},
        {_FLAT.format(x="p.AdditionalAttributes.piescategorynamesjson")},
        {_FLAT.format(x="p.AdditionalAttributes.piessubcategorynamesjson")}] AS breadcrumb,
       page_id, min(seen) OVER (PARTITION BY p.Barcode) AS first_seen, max(seen) OVER (PARTITION BY p.Barcode) AS last_seen
FROM p WHERE p.Barcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.Barcode ORDER BY seen DESC, page_id DESC, i DESC, j DESC) = 1
"""
