"""Column expressions shared by the operators."""

from linewise.functions.text import (
    category_parts,
    numeric_value,
    page_label,
    pair_file_name,
    sanitize_name,
    shortest_decimal_text,
    trim_ascii,
    value_text,
)
from linewise.functions.times import (
    duration_ms,
    format_instant_offset,
    format_ts_ms,
    format_wall_offset,
    instant_to_local,
    parse_time_text,
)

__all__ = [
    "category_parts", "numeric_value", "page_label", "pair_file_name", "sanitize_name",
    "shortest_decimal_text", "trim_ascii", "value_text", "duration_ms",
    "format_instant_offset", "format_ts_ms", "format_wall_offset", "instant_to_local",
    "parse_time_text",
]
