"""Column expressions used inside the table jobs."""

from tessera.functions.dates import (calendar_parts, in_hours, in_years, parse_timestamp, shift_years,
                                     utc_day, year_start)
from tessera.functions.sql import register_sql_functions
from tessera.functions.text import (clean_text, display_name, flatten_json_list,
                                    format_price, int_or_zero, parse_grouped_number,
                                    percent_change, shorten, split_credits, start_year, strip)

__all__ = [
    "calendar_parts",
    "clean_text", "display_name", "flatten_json_list", "format_price", "in_hours",
    "in_years", "int_or_zero", "parse_grouped_number", "parse_timestamp", "percent_change",
    "register_sql_functions", "shift_years", "shorten", "split_credits", "start_year",
    "strip", "utc_day", "year_start",
]
