"""Functions exposed to Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Same rule as dates.shift_years: calendar years, time of day kept, 29 February
# clamped to 28 February, NULL in gives NULL out.
SHIFT_YEARS_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(ts TIMESTAMP, years INT DEFAULT 3)
RETURNS TIMESTAMP
RETURN ts + make_ym_interval(years, 0)
"""


def register_sql_functions(spark: SparkSession, name: str = "shift_years") -> None:
    """Register the year shift as a SQL function with a timestamp result.

    It is a SQL function, not a Python one, so calls stay inside generated code.
    """
    spark.sql(SHIFT_YEARS_DDL.format(name=name))
