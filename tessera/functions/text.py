"""Text cleaning column expressions, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value.
_OUTER_SPACE = r"(?U)\A\s+|\s+\z"
# The dash that separates the first and last year of a series' run.
EN_DASH = "–"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space (Unicode-aware) from both ends; ``trim`` only removes spaces."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """Strip, delete line feeds inside without adding a space, strip again."""
    return strip(F.regexp_replace(strip(c), "\n", ""))


def start_year(c: Column | str) -> Column:
    """First year of ``(2010–2022)``-style text; NULL unless it is plain ASCII digits."""
    head = F.substring_index(F.btrim(_col(c), F.lit("() ")), EN_DASH, 1)
    return F.when(head.rlike(r"\A[0-9]+\z"), head)


def split_credits(c: Column | str) -> Column:
    """Struct of ``directors`` and ``stars`` from scraped credit text.

    The cleaned text is split on ``|``. Part 0 gives the directors only when it
    contains ``Director:`` (so ``Directors:`` gives NULL); part 1, when present,
    gives the stars with ``Stars:`` removed (so ``Star:`` stays in the text).
    """
    parts = F.split(clean_text(c), r"\|")
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    directors = F.when(first.contains("Director:"), strip(F.replace(first, F.lit("Director:"), F.lit(""))))
    stars = F.when(second.isNotNull(), strip(F.replace(second, F.lit("Stars:"), F.lit(""))))
    return F.struct(directors.alias("directors"), stars.alias("stars"))


def _number(c: Column) -> Column:
    """Plain decimal text as a double. A cast alone would also take ``12f`` or ``90d``."""
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"), c.try_cast("double"))


def parse_grouped_number(c: Column | str) -> Column:
    """``21,062`` to 21062.0; anything that is not a number (NaN included) to NULL."""
    return _number(F.replace(_col(c), F.lit(","), F.lit("")))


def int_or_zero(c: Column | str) -> Column:
    """Numeric text truncated toward zero to an integer; missing or non-numeric gives 0."""
    return F.coalesce(_number(_col(c)).try_cast("int"), F.lit(0))


def shorten(c: Column | str, n: int = 30) -> Column:
    """The first ``n`` characters."""
    return F.substring(_col(c), 1, n)


def format_price(c: Column | str) -> Column:
    """Price as text with one decimal, rounded half-up from its shortest decimal form.

    12.25 gives ``12.3``; NULL and NaN give ``0.0``.
    """
    x = _col(c)
    exact = x.cast("string").try_cast("decimal(38,9)")
    text = F.round(exact, 1).cast("decimal(38,1)").cast("string")
    return F.when(x.isNull() | F.isnan(x), F.lit("0.0")).otherwise(text)


def flatten_json_list(c: Column | str) -> Column:
    """Delete double quotes and square brackets: ``["Tea","Juice"]`` gives ``Tea,Juice``."""
    return F.translate(_col(c), '"[]', "")


def display_name(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest."""
    return F.initcap(_col(c))


def percent_change(new: Column | str, old: Column | str, places: int = 2) -> Column:
    """``(new - old) / old * 100`` rounded half-up; NULL for a zero or missing base."""
    n, o = _col(new), _col(old)
    return F.round(F.try_divide(n - o, o) * 100, places)
