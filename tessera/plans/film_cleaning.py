"""Film list cleaning job.

Reads the scraped list as headered CSV whose quoted fields span lines (or as
Parquet), cleans it into typed columns in one projection, writes the cleaned
rows as Parquet and as a headered CSV export, and publishes the Parquet copy
as an external table, so readers query the cleaned rows, not the raw file.
The table sits on Parquet because CSV cannot keep an empty text apart from
NULL, nor the column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.cleaning import clean_films
from tessera.session import run_dir
from tessera.sources.files import read_csv, write_csv, write_parquet
from tessera.sources.schemas import FILM_SCHEMA, table_path
from tessera.sources.tables import register_external

def read_films(spark: SparkSession, path: str) -> DataFrame:
    """The raw list, every column text: Parquet by extension, else multi-line headered CSV."""
    if path.rstrip("/").lower().endswith(".parquet"):
        return spark.read.schema(FILM_SCHEMA).parquet(path)
    return read_csv(spark, path, schema=FILM_SCHEMA, multiline=True)


def run_film_cleaning(spark: SparkSession, source: str, out_dir: str,
                      table: str = "films_clean") -> DataFrame:
    """Clean; write ``out_dir``/table (Parquet) and ``out_dir``/csv; register ``table``; return it."""
    write_parquet(clean_films(read_films(spark, source)), f"{out_dir}/table")
    cleaned = spark.read.parquet(f"{out_dir}/table")
    write_csv(cleaned, f"{out_dir}/csv")
    register_external(spark, table, f"{out_dir}/table", fmt="parquet")
    return spark.table(table)


def film_cleaning_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the film table directly from its Parquet copy."""
    return run_film_cleaning(spark, table_path(sf_dir, "films"), run_dir(spark, "films-clean"))


# --- the same results as DuckDB SQL, over a view named ``films`` ---------------------------------

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _clean(col: str) -> str:
    inner = _STRIP.format(x=col)
    return _STRIP.format(x=f"replace({inner}, chr(10), '')")


CLEAN_FILMS_SQL = f"""
WITH f AS (
  SELECT *, string_split({_clean('stars')}, '|') AS parts,
         split_part(trim(year, '() '), '–', 1) AS head,
         TRY_CAST(replace(votes, ',', '') AS DOUBLE) AS v
  FROM films)
SELECT movies,
       CASE WHEN regexp_matches(head, '^[0-9]+$') THEN head END AS year,
       {_clean('genre')} AS genre, rating, {_clean('one_line')} AS one_line,
       CASE WHEN contains(parts[1], 'Director:')
            THEN {_STRIP.format(x="replace(parts[1], 'Director:', '')")} END AS directors,
       CASE WHEN len(parts) > 1
            THEN {_STRIP.format(x="replace(parts[2], 'Stars:', '')")} END AS stars,
       CASE WHEN isnan(v) THEN NULL ELSE v END AS votes,
       coalesce(TRY_CAST(trunc(TRY_CAST(runtime AS DOUBLE)) AS INTEGER), 0) AS runtime,
       {_clean('gross')} AS gross
FROM f
"""
