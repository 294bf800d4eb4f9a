"""Column expressions: every cleaning and formatting rule as a native Spark
expression, so it runs inside whole-stage code generation with no Python UDF."""

from emberline.functions.text import is_missing, null_if_token, nonblank
from emberline.functions.timestamps import parse_timestamp, parse_timestamps, combine_date_time
from emberline.functions.geo import point_coordinates, coerce_coordinate, point_is_readable
from emberline.functions.address import split_address
from emberline.functions.actions import collect_actions
from emberline.functions.measures import coerce_double, coerce_count, is_number
from emberline.functions.report import (
    severity_band, weekday_name, month_start, format_decimal, format_metric_value,
)

__all__ = [
    "is_missing", "null_if_token", "nonblank", "parse_timestamp", "parse_timestamps", "combine_date_time",
    "point_coordinates", "coerce_coordinate", "point_is_readable", "split_address",
    "collect_actions", "coerce_double", "coerce_count", "is_number", "severity_band",
    "weekday_name", "month_start", "format_decimal", "format_metric_value",
]
