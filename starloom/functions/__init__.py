"""Column expressions: calendar buckets, load times and CSV field handling."""

from starloom.functions.dates import load_timestamp, month_start, year_month
from starloom.functions.csvtext import (
    csv_line,
    render_field,
    split_csv_fields,
    unquote_field,
)

__all__ = [
    "csv_line",
    "load_timestamp",
    "month_start",
    "render_field",
    "split_csv_fields",
    "unquote_field",
    "year_month",
]
