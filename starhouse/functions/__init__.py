"""Column expressions shared by the warehouse operators (all JVM-side)."""

from starhouse.functions.numeric import mean_rounded, rounded_div, to_decimal, to_int
from starhouse.functions.text import full_name, normalize_title, zip_text
from starhouse.functions.timestamps import (date_key, day_name_padded, month_name_padded,
                                            parse_export_timestamp, with_parsed_timestamps)

__all__ = [
    "date_key", "day_name_padded", "full_name", "mean_rounded", "month_name_padded",
    "normalize_title", "parse_export_timestamp", "rounded_div", "to_decimal", "to_int",
    "with_parsed_timestamps", "zip_text",
]
