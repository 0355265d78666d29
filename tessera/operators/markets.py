"""Operators over stored market API responses and daily price series.

Bodies are parsed in the JVM with ``from_json`` against declared schemas whose
leaves are text, then converted with ``try_cast``, so a quoted number, an
empty string or ``NaN`` becomes a value or NULL and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_day
from tessera.functions.text import display_name, percent_change

DECIMAL = "decimal(38,18)"
# Listing records and history entries, every leaf read as text.
ASSET_FIELDS = ["id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd",
                "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr", "explorer"]
NUMERIC_FIELDS = ["supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd",
                  "changePercent24Hr", "vwap24Hr"]
ASSET_RECORD = "STRUCT<" + ", ".join(f"`{f}`: STRING" for f in ASSET_FIELDS) + ">"
HISTORY_ITEM = "STRUCT<priceUsd: STRING, time: STRING, date: STRING>"
HISTORY_ENDPOINT = r"^assets/([^/]+)/history\?interval=d1$"
LISTING_ENDPOINT = "assets"


def to_rank(c: Column) -> Column:
    """Integer value of a JSON number or of digit text; anything else is NULL."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("int"))


def to_decimal(c: Column) -> Column:
    """Decimal text or a JSON number as DECIMAL(38,18); empty, NaN or other text is NULL."""
    return c.try_cast(DECIMAL)


def usable_data(body: Column) -> Column:
    """Elements of the ``data`` array; NULL unless the whole text is one JSON value with such an array.

    Read inside brackets, so that text after the value can't pass unseen.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.transform(F.array(whole), lambda v: F.when(
        F.size(F.try_variant_get(v, "$", "array<variant>")) == 1,
        F.try_variant_get(v, "$[0].data", "array<variant>")))[0]


def response_rejects(responses: DataFrame, body: str = "body", status: str = "status",
                     ok_status: int = 200, key: str = "response_id") -> DataFrame:
    """Stored responses without usable data: another status, or a NULL, non-JSON or data-less body.

    reason is ``status`` for a failed status, else ``body``; one row per ``key``.
    """
    bad_status = ~F.col(status).eqNullSafe(F.lit(ok_status))
    named = [c for c in (key, "endpoint", "requested_at", status) if c in responses.columns]
    bad = responses.where(bad_status | usable_data(F.col(body)).isNull())
    found = bad.select(*named, F.when(bad_status, "status").otherwise("body").alias("reason"))
    return found.dropDuplicates([key] if key in responses.columns else None)


def unwrap_responses(responses: DataFrame, item_schema: str, body: str = "body",
                     status: str = "status", keep: list[str] | None = None,
                     ok_status: int = 200) -> tuple[DataFrame, DataFrame]:
    """(items, rejects) from stored API responses whose body wraps a ``data`` array.

    items: one row per array element with its 0-based ``position`` and the
    element as struct ``item`` (``item_schema``, leaves best read as text; NULL
    for an element that is no object), plus the ``keep`` columns. rejects:
    responses with another status, or a body that is missing, not JSON, or
    without a data array, as ``response_rejects`` reports them. Every response is
    in one of the two, unless its array is empty.
    """
    cols = keep or []
    elements = F.transform(usable_data(F.col(body)), lambda v: F.from_json(F.to_json(v), item_schema))
    # posexplode of a missing array gives no rows; a separate NULL filter would be
    # pushed below the projection and parse every body a second time.
    items = (responses.where(F.col(status) == ok_status)
             .select(*cols, F.posexplode(elements).alias("position", "item"))
             .withColumn("position", F.col("position").cast("int")))
    return items, response_rejects(responses, body, status, ok_status)


def unwrap_history(responses: DataFrame, dedupe: bool = True,
                   assets: DataFrame | None = None) -> DataFrame:
    """One row per entry of each successful daily-history response.

    Output: response_id, asset_id (from the endpoint), requested_at, position
    (0-based payload index), time_ms, price_usd (DECIMAL(38,18), NULL when
    missing or not numeric). Copies of a response count once when ``dedupe``;
    callers that only aggregate per (asset, day) can skip that shuffle.
    ``assets`` (a frame of ``asset_id``) keeps only those assets' responses,
    before any body is parsed; a caller whose list is bounded broadcasts it.
    """
    ok = responses.where((F.col("status") == 200) & F.col("endpoint").rlike(HISTORY_ENDPOINT))
    keyed = ok.withColumn("asset_id", F.regexp_extract("endpoint", HISTORY_ENDPOINT, 1))
    if assets is not None:
        keyed = keyed.join(assets.select("asset_id"), "asset_id", "left_semi")
    if dedupe:
        keyed = keyed.dropDuplicates(["response_id"])
    items, _ = unwrap_responses(keyed, HISTORY_ITEM, keep=["response_id", "asset_id", "requested_at"])
    return items.select("response_id", "asset_id", "requested_at", "position",
                        F.col("item.time").try_cast("bigint").alias("time_ms"),
                        to_decimal(F.col("item.priceUsd")).alias("price_usd"))


def unwrap_listing(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per asset of each successful listing response, in payload order."""
    ok = responses.where((F.col("status") == 200) & (F.col("endpoint") == LISTING_ENDPOINT))
    if dedupe:
        ok = ok.dropDuplicates(["response_id"])
    items, _ = unwrap_responses(ok, ASSET_RECORD, keep=["response_id", "requested_at"])
    rec = F.col("item")
    return items.select("response_id", "requested_at", "position",
                        rec["id"].alias("id"), to_rank(rec["rank"]).alias("rank"),
                        rec["symbol"].alias("symbol"), rec["name"].alias("name"),
                        to_decimal(rec["priceUsd"]).alias("price_usd"))


def latest_listing(responses: DataFrame) -> DataFrame:
    """The latest successful listing response, at most one row, even if it lists nothing.

    Greatest time, ties by greater id; a one-row aggregate over all responses.
    """
    usable = responses.where((F.col("status") == 200) & (F.col("endpoint") == LISTING_ENDPOINT)
                             & usable_data(F.col("body")).isNotNull())
    columns = ["response_id", "requested_at", "endpoint", "status", "body"]
    return (usable.agg(F.max_by(F.struct(*columns), F.struct("requested_at", "response_id")).alias("latest"))
            .where("latest IS NOT NULL").select("latest.*"))


def top_ranked(listing: DataFrame, n: int = 50) -> DataFrame:
    """The first n records of one listing, in payload order, whose rank is present and at most n.

    A listing stored more than once counts once.
    """
    return (listing.dropDuplicates(["position"])
            .where(F.col("rank").isNotNull() & (F.col("rank") <= n))
            .orderBy("position").limit(n)
            .select("position", "id", "rank"))


def daily_prices(history: DataFrame, places: int = 3) -> DataFrame:
    """One price per (asset_id, UTC day), rounded half-up to ``places``, as a double.

    Among non-NULL entries of a day the latest response wins (requested_at,
    then response_id), and within it the last entry in payload order. The
    choice is a ``max_by`` aggregate, combined map-side, so repeated copies of
    a response never change the answer.
    """
    order = F.struct("requested_at", "response_id", "position")
    return (history.where(F.col("price_usd").isNotNull() & F.col("time_ms").isNotNull())
            .groupBy("asset_id", utc_day("time_ms").alias("day"))
            .agg(F.max_by("price_usd", order).alias("_price"))
            .select("asset_id", "day", F.round("_price", places).cast("double").alias("price")))


def price_as_of(records: DataFrame, daily: DataFrame, price: str = "price") -> DataFrame:
    """Adds to each record the asset's latest daily price before the record's UTC day, and the change since, in percent.

    The price is looked up once per asset and day of the records, of which there are few, and then
    joined to the records by both. So an asset with very many records needs no task of its own.
    """
    date = F.to_date("msg_time")
    wanted = records.select("id", date.alias("date")).distinct().withColumn("known", F.lit(None).cast("struct<day: date, daily_price: double>"))
    prices = daily.select(F.col("asset_id").alias("id"), F.col("day").alias("date"), F.struct("day", F.col("price").alias("daily_price")).alias("known"))
    earlier = Window.partitionBy("id").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    found = wanted.union(prices).withColumn("latest", F.max("known").over(earlier)).where("known IS NULL").select("id", "date", "latest.*")
    change = F.try_divide(F.col(price).cast("double") - F.col("daily_price"), F.col("daily_price")) * 100
    return records.withColumn("date", date).join(found, ["id", "date"], "left").drop("date").withColumn("change_pct", change)


def period_returns(daily: DataFrame, offsets: tuple[int, int, int] = (1, 6, 28),
                   asset: str = "asset_id", day: str = "day", price: str = "price") -> DataFrame:
    """(Asset, Value, Day, Week, Month): latest price and percent changes per asset.

    Observations are the days present, newest first; the changes compare the
    latest price with the one ``offsets`` observations earlier, NULL when there
    is no such observation or its price is 0. The window is partitioned by
    asset, which holds at most one row per calendar day.
    """
    w = Window.partitionBy(asset).orderBy(F.col(day).desc())
    d, wk, m = offsets
    ranked = daily.select(
        asset, price, F.row_number().over(w).alias("_rn"),
        F.lead(price, d).over(w).alias("_d"), F.lead(price, wk).over(w).alias("_w"),
        F.lead(price, m).over(w).alias("_m"))
    return (ranked.where(F.col("_rn") == 1)
            .select(display_name(F.col(asset)).alias("Asset"), F.col(price).alias("Value"),
                    percent_change(price, "_d").alias("Day"),
                    percent_change(price, "_w").alias("Week"),
                    percent_change(price, "_m").alias("Month")))


def to_wide(daily: DataFrame, days: list | None = None, asset: str = "asset_id",
            day: str = "day", price: str = "price") -> DataFrame:
    """One row per asset, one column per date (named ``yyyy-MM-dd``)."""
    keyed = daily.select(asset, F.date_format(day, "yyyy-MM-dd").alias("_d"), price)
    labels = [str(x) for x in days] if days is not None else None
    return (keyed.groupBy(F.col(asset).alias("Asset"))
            .pivot("_d", labels).agg(F.first(price)))


def from_wide(wide: DataFrame) -> DataFrame:
    """Back to (asset_id, day, price); empty cells are dropped.

    The asset is read from the first column by position, whatever its header
    says (some exports label it ``Date``); every other column is a date.
    """
    asset = wide.columns[0]
    dates = wide.columns[1:]
    if not dates:
        return wide.sparkSession.createDataFrame([], "asset_id STRING, day DATE, price DOUBLE")
    typed = wide.select(F.col(f"`{asset}`").alias("_asset"),
                        *[F.col(f"`{c}`").cast("double").alias(c) for c in dates])
    long = typed.unpivot(["_asset"], dates, "_d", "price")
    return (long.where(F.col("price").isNotNull())
            .select(F.col("_asset").alias("asset_id"), F.to_date("_d").alias("day"),
                    F.col("price").cast("double")))
