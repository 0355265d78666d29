"""Operators over police incident records.

The export carries wall-clock text on a 12-hour clock. ``prepare_incidents``
parses it once and moves it forward by a fixed number of years; the reports
filter, group and rank the prepared rows. Every report is a partial/final
aggregation, so a hot place or type (one group holding a large share of the
rows) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import in_hours, in_years, parse_timestamp, shift_years
from tessera.session import large, stage

PREPARED_COLUMNS = ["id", "case_number", "date_ts", "Year", "Primary_Type",
                    "Location_Description", "Arrest_Flag"]


def prepare_incidents(df: DataFrame, shift: int = 3, date_col: str = "date",
                      year_col: str = "year") -> DataFrame:
    """Rename the used columns, parse and shift the date and the reported year.

    Output: id, case_number, date_ts (parsed and shifted; NULL when the text is
    missing or unparseable), Year (reported year + shift), Primary_Type,
    Location_Description, Arrest_Flag, all copied without trimming or case folding.

    The parsed time sits in a one-element ``explode``, so report filters on it
    are not pushed below and re-parsed; filters on the copied columns still
    reach the scan.
    """
    date_ts = shift_years(parse_timestamp(date_col), shift)
    return df.select(
        F.col("id"),
        F.col("case_number"),
        (F.col(year_col) + F.lit(shift)).cast("int").alias("Year"),
        F.col("primary_type").alias("Primary_Type"),
        F.col("location_description").alias("Location_Description"),
        F.col("arrest").alias("Arrest_Flag"),
        F.explode(F.array(date_ts)).alias("date_ts"),
    ).select(*PREPARED_COLUMNS)


def monthly_counts(prepared: DataFrame, as_of_year: int, lookback: int = 5,
                   ts: str = "date_ts") -> DataFrame:
    """(Month, TotalCrimes) pooled over years ``as_of_year - lookback`` .. ``as_of_year``.

    That span holds ``lookback + 1`` calendar years. At most 12 rows, by month.
    """
    return (prepared.where(in_years(ts, as_of_year - lookback, as_of_year))
            .groupBy(F.month(ts).alias("Month"))
            .agg(F.count(F.lit(1)).alias("TotalCrimes"))
            .orderBy("Month"))


def yearly_counts(prepared: DataFrame, ts: str = "date_ts") -> DataFrame:
    """(Year, TotalCrimes) over all rows; rows without a date form the NULL year."""
    return (prepared.groupBy(F.year(ts).alias("Year"))
            .agg(F.count(F.lit(1)).alias("TotalCrimes"))
            .orderBy(F.col("Year").asc_nulls_first()))


def night_counts(prepared: DataFrame, start: int = 22, end: int = 4, ts: str = "date_ts",
                 place: str = "Location_Description", ascending: bool = False) -> DataFrame:
    """(place, TotalCrimes) in an hour band that may wrap midnight, busiest first.

    ``ascending=True`` lists the quietest places first instead.
    """
    counts = (prepared.where(in_hours(ts, start, end))
              .groupBy(place).agg(F.count(F.lit(1)).alias("TotalCrimes")))
    order = F.col("TotalCrimes").asc() if ascending else F.col("TotalCrimes").desc()
    return counts.orderBy(order)


def flagged_counts(prepared: DataFrame, first: int = 2016, last: int = 2019,
                   ts: str = "date_ts", kind: str = "Primary_Type",
                   flag: str = "Arrest_Flag") -> DataFrame:
    """(kind, TotalArrests) for flagged rows in the year range, largest first.

    Kinds without a flagged row are absent; see ``flag_rates`` for rates.
    """
    return (prepared.where(F.col(flag) & in_years(ts, first, last))
            .groupBy(kind).agg(F.count(F.lit(1)).alias("TotalArrests"))
            .orderBy(F.col("TotalArrests").desc()))


def flag_rates(prepared: DataFrame, first: int = 2016, last: int = 2019,
               ts: str = "date_ts", kind: str = "Primary_Type",
               flag: str = "Arrest_Flag") -> DataFrame:
    """(kind, TotalCrimes, TotalArrests, ArrestRate) in the year range; NULL flags are not arrests."""
    return (prepared.where(in_years(ts, first, last))
            .groupBy(kind)
            .agg(F.count(F.lit(1)).alias("TotalCrimes"),
                 F.count_if(F.coalesce(F.col(flag), F.lit(False))).alias("TotalArrests"))
            .withColumn("ArrestRate", (F.col("TotalArrests") / F.col("TotalCrimes")).cast("double")))


def top_places_per_year(prepared: DataFrame, as_of_year: int, years: int = 3, k: int = 10,
                        kind_value: str = "THEFT", ts: str = "date_ts",
                        kind: str = "Primary_Type", place: str = "Location_Description",
                        year_col: str = "Year", count_name: str = "TotalThefts") -> DataFrame:
    """(Year, place, count, Rank): the k busiest places per year for one kind of incident.

    Rows are filtered on the timestamp's year but grouped on ``year_col``. Ties
    share a rank (competition ranking), so a year can have more than k rows.
    The window runs over the aggregated (year, place) rows, never over raw rows.
    """
    counts = (prepared
              .where((F.col(kind) == F.lit(kind_value))
                     & in_years(ts, as_of_year - years + 1, as_of_year))
              .groupBy(year_col, place).agg(F.count(F.lit(1)).alias(count_name)))
    ranked = counts.withColumn(
        "Rank", F.rank().over(Window.partitionBy(year_col).orderBy(F.col(count_name).desc())))
    return (ranked.where(F.col("Rank") <= k)
            .select(F.col(year_col).alias("Year"), place, count_name,
                    F.col("Rank").cast("int").alias("Rank")))


def hour_profile(prepared: DataFrame, ts: str = "date_ts") -> DataFrame:
    """(Year, Month, Hour, TotalCrimes) for every combination that occurs."""
    return (prepared.where(F.col(ts).isNotNull())
            .groupBy(F.year(ts).alias("Year"), F.month(ts).alias("Month"),
                     F.hour(ts).alias("Hour"))
            .agg(F.count(F.lit(1)).alias("TotalCrimes")))


def distinct_cases_by_year(prepared: DataFrame, ts: str = "date_ts", case: str = "case_number",
                           rsd: float = 0.01) -> DataFrame:
    """(Year, DistinctCases): a HyperLogLog++ estimate of distinct case numbers per year.

    The sketch is fixed-size per group and merges map-side, so no case number
    is shuffled. ``rsd`` is the relative standard deviation of the estimate.
    """
    return (prepared.where(F.col(ts).isNotNull())
            .groupBy(F.year(ts).alias("Year"))
            .agg(F.approx_count_distinct(case, rsd=rsd).cast("bigint").alias("DistinctCases")))


def latest_records(df: DataFrame, key: str = "id", updated: str = "updated_on",
                   columns: list[str] | None = None) -> DataFrame:
    """The most recently updated row per key, by the parsed ``updated`` text.

    Unparseable update times lose to any parseable one. ``max_by`` is a
    declarative aggregate, so each partition keeps one candidate per key before
    the shuffle: re-exports and repeats are folded map-side.
    """
    cols = columns or df.columns
    parsed = parse_timestamp(updated)
    order: Column = F.struct(parsed.isNotNull().alias("ok"), parsed.alias("ts"))
    best = F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), order)
    return df.groupBy(key).agg(best.alias("_row")).select(key, "_row.*").select(*cols)


def export_versions(df: DataFrame, key: str = "id", updated: str = "updated_on",
                    flag: str = "arrest") -> DataFrame:
    """Per id exported more than once as different rows: versions, update span, flag changes.

    Exact repeats count once. Output: id, versions (distinct rows), first_update
    and last_update (parsed), flag_changed (the flag differs between versions).
    Distinct rows first, then one aggregate per id, both combined map-side.
    """
    parsed = parse_timestamp(updated)
    rows = df.distinct()
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min(parsed).alias("first_update"),
                 F.max(parsed).alias("last_update"),
                 (F.count_distinct(F.col(flag)) > 1).alias("flag_changed"))
            .where(F.col("versions") > 1))


def near_repeats(incidents: DataFrame, feet: int = 1320, days: int = 28) -> DataFrame:
    """(id, earlier_incidents): earlier incidents of the same type nearby, per incident.

    Counts the other ids with a row of exactly the same type, at most ``feet`` away
    in a straight line and earlier by at most ``days`` times 24 hours. Rows without
    both coordinates or a readable date are left out; repeated rows count once.

    Rows meet by type, square of ``feet`` and span of ``days``. An earlier row is sent to its own square
    and the ones to the west and east; a later row to its own square and the ones to the south and north,
    in its own span and the one before. So two rows meet at most once, and a row is compared only with
    what happened around it.
    """
    span = days * 86_400
    rows = stage(incidents.where("x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL").select(
        "id", "primary_type", F.col("x_coordinate").cast("long").alias("x"), F.col("y_coordinate").cast("long").alias("y"),
        F.explode(F.array(F.unix_timestamp(parse_timestamp("date")))).alias("at")).where("at IS NOT NULL").distinct(), "located-incidents")

    def cell(c: str, size: int) -> Column:
        return F.floor(F.col(c) / size)

    sent = F.array(*[F.struct((cell("y", feet) + j).alias("cy"), (cell("at", span) - k).alias("ct")) for j in (-1, 0, 1) for k in (0, 1)])
    later = rows.select("*", F.inline(sent))
    earlier = rows.select(F.col("id").alias("other"), F.col("primary_type").alias("type"), F.col("x").alias("ox"), F.col("y").alias("oy"),
                          F.col("at").alias("before"), F.explode(F.array(*[cell("x", feet) + i for i in (-1, 0, 1)])).alias("cx"))
    # The other cells follow from columns that travel anyway.
    meet = ((F.col("primary_type") == F.col("type")) & (cell("x", feet) == F.col("cx"))
            & (F.col("cy") == cell("oy", feet)) & (F.col("ct") == cell("before", span)))
    apart = (F.col("x") - F.col("ox")) * (F.col("x") - F.col("ox")) + (F.col("y") - F.col("oy")) * (F.col("y") - F.col("oy"))
    pairs = later.join(large(earlier), meet).where(
        (F.col("id") != F.col("other")) & (F.col("before") < F.col("at")) & (F.col("at") - F.col("before") <= span)
        & (apart <= feet * feet)).select("id", "other")
    alone = rows.select("id", F.lit(None).cast("bigint").alias("other"))
    return pairs.union(alone).groupBy("id").agg(F.count_distinct("other").alias("earlier_incidents"))
