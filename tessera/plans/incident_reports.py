"""Incident report jobs.

The batch job reads the export with a declared schema, prepares it once
(parse, shift, rename), stages the seven prepared columns as Parquet in the
shared folder, and computes five reports from that staged copy, so each report
scans a narrow columnar file with its date range pushed into the scan:

1. incidents per calendar month over six shifted years up to the as-of year;
2. the ten busiest theft places in each of the last three years, ties sharing a rank;
3. incidents per shifted year;
4. incidents between 22:00 and 04:59 per place;
5. arrests per incident type in shifted years 2016 to 2019.

Each report is written as its own Parquet folder and a manifest marks the run
complete only after all five exist. The loader turns every published folder
into a warehouse table, appending and keeping distinct rows so a reload
changes nothing.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_timestamp
from tessera.functions.sql import register_sql_functions
from tessera.operators import incidents as ops
from tessera.operators.hot_spots import hot_spots
from tessera.operators.relational import append_distinct, distinct_rows, sanitize_columns
from tessera.session import run_dir, shared_dir, stage, use_utc
from tessera.sources.files import read_any, write_parquet
from tessera.sources.schemas import INCIDENT_SCHEMA, table_path
from tessera.sources.tables import (ensure_database, holds_parquet, list_folders,
                                    path_exists, read_text, replace_table, write_text)

AS_OF_YEAR = 2024
REPORT_NAMES = [f"question{i}_output" for i in range(1, 6)]
# Column each published report is stored in descending order of.
REPORT_SORT = {
    "question1_output": "Month",
    "question2_output": "Year",
    "question3_output": "Year",
    "question4_output": "TotalCrimes",
    "question5_output": "TotalArrests",
}
MANIFEST = "_manifest.json"
WAREHOUSE_DB = "tessera"


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """The export as Parquet or headered CSV (by extension), with the declared schema."""
    if path.rstrip("/").lower().endswith(".parquet"):
        return spark.read.schema(INCIDENT_SCHEMA).parquet(path)
    return read_any(spark, path, schema=INCIDENT_SCHEMA)


def _prepared(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.prepare_incidents(read_incidents(spark, table_path(sf_dir, "incidents")))


def build_reports(prepared: DataFrame, as_of_year: int = AS_OF_YEAR) -> dict[str, DataFrame]:
    """The five reports, keyed by their published folder name."""
    return {
        "question1_output": ops.monthly_counts(prepared, as_of_year),
        "question2_output": ops.top_places_per_year(prepared, as_of_year),
        "question3_output": ops.yearly_counts(prepared),
        "question4_output": ops.night_counts(prepared),
        "question5_output": ops.flagged_counts(prepared, 2016, 2019),
    }


def _write_manifest(spark: SparkSession, root: str, state: str, run_id: str,
                    counts: dict[str, int] | None = None) -> None:
    record = {"run_id": run_id, "state": state, "written_at": time.time(), "reports": counts or {}}
    write_text(spark, f"{root}/{MANIFEST}", json.dumps(record, sort_keys=True))


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """The publication manifest of ``root``, or None when there is none yet."""
    if not path_exists(spark, f"{root}/{MANIFEST}"):
        return None
    return json.loads(read_text(spark, f"{root}/{MANIFEST}"))


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each report to ``<root>/<name>.parquet``, then mark the run complete.

    The manifest is first set to ``running`` for this run, so a failure part way
    leaves no completion marker; only after every report is written is it set
    to ``complete``. Returns (report, row_count) per report.
    """
    run_id = uuid.uuid4().hex
    _write_manifest(spark, root, "running", run_id)
    counts: dict[str, int] = {}
    for name, df in reports.items():
        path = f"{root}/{name}.parquet"
        write_parquet(df, path)
        counts[name] = spark.read.parquet(path).count()
    _write_manifest(spark, root, "complete", run_id, counts)
    return spark.createDataFrame(list(counts.items()), "report STRING, row_count BIGINT")


def wait_for_marker(spark: SparkSession, root: str, timeout_s: float = 0.0,
                    poll_s: float = 5.0) -> dict:
    """Block until the manifest under ``root`` says complete, or fail after ``timeout_s``."""
    deadline = time.monotonic() + timeout_s
    while True:
        manifest = read_manifest(spark, root)
        if manifest and manifest.get("state") == "complete":
            return manifest
        if time.monotonic() >= deadline:
            raise TimeoutError(f"no completed publication under {root}")
        time.sleep(poll_s)


def load_reports(spark: SparkSession, root: str, database: str = WAREHOUSE_DB,
                 timeout_s: float = 0.0) -> DataFrame:
    """Load every published report folder into ``database.<name>``.

    A folder counts when it holds Parquet; its table is named by the folder
    name before the first dot. Rows are appended and made distinct, then
    stored sorted descending by the report's measure. A failing folder is
    recorded and the others still load. Returns (table_name, status,
    row_count, error) per folder.
    """
    wait_for_marker(spark, root, timeout_s=timeout_s)
    results = []
    for folder in list_folders(spark, root):
        base = folder.rstrip("/").rsplit("/", 1)[-1]
        if base.startswith(("_", ".")) or not holds_parquet(spark, folder):
            continue
        table = base.split(".", 1)[0]
        full = f"`{database}`.`{table}`"
        try:
            incoming = spark.read.parquet(folder)
            if spark.catalog.tableExists(f"{database}.{table}"):
                merged = append_distinct(spark.table(full), incoming)
            else:
                merged = distinct_rows(incoming)
            # Materialise in the reliable checkpoint folder: the table cannot be
            # overwritten while the plan still reads it.
            merged = merged.checkpoint(eager=True)
            sort_col = REPORT_SORT.get(table)
            if sort_col:
                merged = merged.orderBy(F.col(sort_col).desc())
            replace_table(merged, full)
            results.append((table, "loaded", spark.table(full).count(), None))
        except Exception as exc:  # one failing folder must not stop the others
            results.append((table, "failed", None, str(exc)[:500]))
    return spark.createDataFrame(
        results, "table_name STRING, status STRING, row_count BIGINT, error STRING")


def run_incident_reports(spark: SparkSession, source: str, root: str,
                         as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Whole batch job: read, prepare once, stage, compute and publish the five reports."""
    use_utc(spark)
    staged = stage(ops.prepare_incidents(read_incidents(spark, source)), "incident-prepared")
    return publish_reports(spark, build_reports(staged, as_of_year), root)


def copy_raw_incidents(spark: SparkSession, source: str, table: str,
                       database: str = WAREHOUSE_DB) -> DataFrame:
    """Second variant: clean column names and replace a warehouse table with the raw rows."""
    ensure_database(spark, database, f"{shared_dir(spark)}/warehouse/{database}.db")
    df = sanitize_columns(read_incidents(spark, source))
    replace_table(df, f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


# --- queries over a folder of tables -------------------------------------------------

def incident_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepared incidents: parsed, shifted date and year, renamed columns."""
    return _prepared(spark, sf_dir)


def incident_monthly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report 1 as of 2024."""
    return ops.monthly_counts(_prepared(spark, sf_dir), AS_OF_YEAR)


def incident_top_theft_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report 2 as of 2024: top ten theft places per year over three years."""
    return ops.top_places_per_year(_prepared(spark, sf_dir), AS_OF_YEAR)


def incident_yearly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report 3."""
    return ops.yearly_counts(_prepared(spark, sf_dir))


def incident_night_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report 4."""
    return ops.night_counts(_prepared(spark, sf_dir))


def incident_arrests_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report 5."""
    return ops.flagged_counts(_prepared(spark, sf_dir), 2016, 2019)


def incident_arrest_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arrest rate per type in shifted years 2016 to 2019."""
    return ops.flag_rates(_prepared(spark, sf_dir), 2016, 2019)


def incident_hour_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts per shifted year, month and hour."""
    return ops.hour_profile(_prepared(spark, sf_dir))


def incident_distinct_cases_by_year_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct case numbers per shifted year."""
    return ops.distinct_cases_by_year(_prepared(spark, sf_dir))


def incident_latest_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Most recently updated export row per incident id."""
    raw = read_incidents(spark, table_path(sf_dir, "incidents"))
    cols = ["id", "case_number", "date", "primary_type", "location_description",
            "arrest", "year", "updated_on"]
    return ops.latest_records(raw.select(*cols))


def incident_case_reexports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids exported more than once with different contents, and whether the arrest flag moved."""
    use_utc(spark)
    return ops.export_versions(read_incidents(spark, table_path(sf_dir, "incidents")))


def incident_near_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Earlier incidents of the same type within a quarter mile and four weeks, per incident."""
    use_utc(spark)
    return ops.near_repeats(read_incidents(spark, table_path(sf_dir, "incidents")))


def incident_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hot spots: places of one type with three incidents within an eighth of a mile, joined into clusters."""
    return hot_spots(read_incidents(spark, table_path(sf_dir, "incidents")))


def incident_distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole-row distinct export."""
    return distinct_rows(read_incidents(spark, table_path(sf_dir, "incidents")))


def incident_shift_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse dates and apply the registered SQL shift function from SQL."""
    use_utc(spark)
    register_sql_functions(spark)
    raw = read_incidents(spark, table_path(sf_dir, "incidents"))
    parsed = raw.select("id", parse_timestamp("date").alias("parsed"))
    return spark.sql("SELECT id, shift_years(parsed) AS date_ts FROM {src}", src=parsed)


def incident_raw_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the raw export, names cleaned, into a warehouse table."""
    return copy_raw_incidents(spark, table_path(sf_dir, "incidents"), "incidents_raw")


def incident_reports_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the whole report job into a fresh folder; one row per written report."""
    return run_incident_reports(spark, table_path(sf_dir, "incidents"),
                                run_dir(spark, "incident-reports"))


def incident_reports_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the reports, load them twice, and count each table's distinct rows."""
    root = run_dir(spark, "incident-reports")
    run_incident_reports(spark, table_path(sf_dir, "incidents"), root)
    database = f"reports_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, database, f"{shared_dir(spark)}/warehouse/{database}.db")
    load_reports(spark, root, database)
    loaded = load_reports(spark, root, database)
    return loaded.where(F.col("status") == "loaded").select("table_name", "row_count")


# --- the same results as DuckDB SQL, over a view named ``incidents`` ------------------------------

PREPARED_INCIDENTS_SQL = """
SELECT id, case_number,
       try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR AS date_ts,
       CAST(year + 3 AS INTEGER) AS Year,
       primary_type AS Primary_Type,
       location_description AS Location_Description,
       arrest AS Arrest_Flag
FROM incidents
"""

MONTHLY_COUNTS_SQL = f"""
WITH p AS ({PREPARED_INCIDENTS_SQL})
SELECT CAST(month(date_ts) AS INTEGER) AS Month, count(*) AS TotalCrimes
FROM p WHERE year(date_ts) BETWEEN 2019 AND 2024
GROUP BY 1 ORDER BY 1
"""

TOP_THEFT_PLACES_SQL = f"""
WITH p AS ({PREPARED_INCIDENTS_SQL}),
c AS (SELECT Year, Location_Description, count(*) AS TotalThefts FROM p
      WHERE Primary_Type = 'THEFT' AND year(date_ts) BETWEEN 2022 AND 2024
      GROUP BY Year, Location_Description)
SELECT Year, Location_Description, TotalThefts, CAST(Rank AS INTEGER) AS Rank
FROM (SELECT *, rank() OVER (PARTITION BY Year ORDER BY TotalThefts DESC) AS Rank FROM c)
WHERE Rank <= 10
"""

YEARLY_COUNTS_SQL = f"""
WITH p AS ({PREPARED_INCIDENTS_SQL})
SELECT CAST(year(date_ts) AS INTEGER) AS Year, count(*) AS TotalCrimes
FROM p GROUP BY 1 ORDER BY 1
"""

NIGHT_PLACES_SQL = f"""
WITH p AS ({PREPARED_INCIDENTS_SQL})
SELECT Location_Description, count(*) AS TotalCrimes
FROM p WHERE hour(date_ts) >= 22 OR hour(date_ts) <= 4
GROUP BY 1 ORDER BY 2 DESC
"""

ARRESTS_BY_TYPE_SQL = f"""
WITH p AS ({PREPARED_INCIDENTS_SQL})
SELECT Primary_Type, count(*) AS TotalArrests
FROM p WHERE Arrest_Flag AND year(date_ts) BETWEEN 2016 AND 2019
GROUP BY 1 ORDER BY 2 DESC
"""

ARREST_RATES_SQL = f"""
WITH p AS ({PREPARED_INCIDENTS_SQL})
SELECT Primary_Type, count(*) AS TotalCrimes,
       count(*) FILTER (WHERE Arrest_Flag) AS TotalArrests,
       CAST(count(*) FILTER (WHERE Arrest_Flag) AS DOUBLE) / count(*) AS ArrestRate
FROM p WHERE year(date_ts) BETWEEN 2016 AND 2019
GROUP BY 1
"""

HOUR_PROFILE_SQL = f"""
WITH p AS ({PREPARED_INCIDENTS_SQL})
SELECT CAST(year(date_ts) AS INTEGER) AS Year, CAST(month(date_ts) AS INTEGER) AS Month,
       CAST(hour(date_ts) AS INTEGER) AS Hour, count(*) AS TotalCrimes
FROM p WHERE date_ts IS NOT NULL GROUP BY 1, 2, 3
"""

SHIFTED_DATES_SQL = """
SELECT id, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR AS date_ts
FROM incidents
"""

DISTINCT_INCIDENT_ROWS_SQL = "SELECT DISTINCT * FROM incidents"

RAW_INCIDENTS_SQL = "SELECT * FROM incidents"

REPORT_ROW_COUNTS_SQL = f"""
SELECT 'question1_output' AS report, (SELECT count(*) FROM ({MONTHLY_COUNTS_SQL})) AS row_count
UNION ALL SELECT 'question2_output', (SELECT count(*) FROM ({TOP_THEFT_PLACES_SQL}))
UNION ALL SELECT 'question3_output', (SELECT count(*) FROM ({YEARLY_COUNTS_SQL}))
UNION ALL SELECT 'question4_output', (SELECT count(*) FROM ({NIGHT_PLACES_SQL}))
UNION ALL SELECT 'question5_output', (SELECT count(*) FROM ({ARRESTS_BY_TYPE_SQL}))
"""

LOADED_REPORT_COUNTS_SQL = REPORT_ROW_COUNTS_SQL.replace(" AS report,", " AS table_name,")

CASE_REEXPORTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM incidents)
SELECT id, count(*) AS versions,
       min(try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) AS first_update,
       max(try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) AS last_update,
       count(DISTINCT arrest) > 1 AS flag_changed
FROM d GROUP BY id HAVING count(*) > 1
"""

NEAR_REPEATS_SQL = """
WITH u AS (SELECT DISTINCT id, primary_type, x_coordinate AS x, y_coordinate AS y,
                  try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS t
           FROM incidents WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL
             AND try_strptime(date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL),
p AS (SELECT a.id, b.id AS other FROM u a JOIN u b ON a.primary_type = b.primary_type AND a.id <> b.id
      AND b.t < a.t AND b.t >= a.t - INTERVAL 28 DAY
      AND (a.x - b.x)::BIGINT * (a.x - b.x) + (a.y - b.y)::BIGINT * (a.y - b.y) <= 1320 * 1320)
SELECT id, count(DISTINCT other) AS earlier_incidents
FROM (SELECT id, other FROM p UNION ALL SELECT id, NULL FROM u) GROUP BY id
"""
