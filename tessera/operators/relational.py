"""General table operators: projection, validation, dedup, upsert and ordering."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
            casts: dict[str, str] | None = None, strict: bool = False) -> DataFrame:
    """Select, drop and cast columns; a value that does not fit becomes NULL or, if ``strict``, an error.

    With ``strict``, a value fits if casting it back gives the same value.
    """
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if casts:
        cast = {c: F.col(c).try_cast(t) for c, t in casts.items()}
        if strict:
            types = dict(out.dtypes)
            cast = {c: F.when(F.col(c).isNull() | F.coalesce(v.try_cast(types[c]) == F.col(c), F.lit(False)), v).otherwise(
                F.raise_error(F.concat(F.lit(f"{c} does not fit {casts[c]}: "), F.col(c).cast("string")))) for c, v in cast.items()}
        out = out.withColumns(cast)
    return out


def sanitized_name(name: str) -> str:
    """Spaces and slashes become underscores; dots are removed."""
    return re.sub(r"[ /]", "_", name).replace(".", "")


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with ``sanitized_name``; colliding results are an error."""
    names = [sanitized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def require_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Fail, naming what is missing, unless every required column is present."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[str], keep: str = "first") -> DataFrame:
    """One row per key: the smallest (``keep="first"``) or largest ``order`` value.

    Implemented as a ``min_by``/``max_by`` aggregate, which keeps one candidate
    per key and partition before the shuffle, rather than a window that would
    sort every row of a hot key in one task.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick = F.min_by if keep == "first" else F.max_by
    others = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(c) for c in order])
    row = pick(F.struct(*[F.col(c) for c in others]), order_key).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, "_row.*").select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULL equals NULL and NaN equals NaN."""
    return df.distinct()


def append_distinct(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append, then keep distinct rows, so loading identical rows twice changes nothing."""
    return existing.unionByName(incoming).distinct()


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys and replace every other column of existing keys, even with NULL.

    Nothing is deleted. ``updates`` must hold at most one row per key.
    """
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_newer(target: DataFrame, updates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Like ``upsert``, but an update replaces a row only when its ``order`` is greater.

    An update that arrives late, with an older order, never replaces a newer row.
    Both sides must hold at most one row per key.
    """
    both = target.unionByName(updates.select(*target.columns))
    return dedupe_by_key(both, keys, order, keep="last")


def sort_report(df: DataFrame, by: str | list[str], descending: bool = True) -> DataFrame:
    """Order a report by its measure, descending unless asked otherwise."""
    cols = [by] if isinstance(by, str) else by
    return df.orderBy(*[F.col(c).desc() if descending else F.col(c).asc() for c in cols])


def preview(df: DataFrame, n: int = 100, order: list[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order`` when given (a top-n sort, not a full one)."""
    return (df.orderBy(*order) if order else df).limit(n)
