"""Column functions: text cleaning, time conversion, calendar labels, casts."""

from marketlake.functions.text import (
    BLANK_PATTERN,
    blank_to_null,
    is_decimal_integer,
    location_country,
    split_list,
)
from marketlake.functions.times import (
    calendar_attributes,
    changed_on,
    previous_day_labels,
    truncate_timestamp,
    epoch_ms_to_timestamp,
    epoch_ms_utc_date,
    midnight,
    parse_published,
    request_window_bounds,
)
from marketlake.functions.numbers import fill_otc, flag_to_int, parse_number, round_volume

__all__ = [
    "BLANK_PATTERN",
    "blank_to_null",
    "is_decimal_integer",
    "location_country",
    "split_list",
    "calendar_attributes",
    "changed_on",
    "previous_day_labels",
    "truncate_timestamp",
    "epoch_ms_to_timestamp",
    "epoch_ms_utc_date",
    "midnight",
    "parse_published",
    "request_window_bounds",
    "fill_otc",
    "flag_to_int",
    "parse_number",
    "round_volume",
]
