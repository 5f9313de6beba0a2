"""Column expressions shared by the operators: patterns, times and JSON."""

from tidemark.functions.json import (
    JSON_WRITE_OPTIONS,
    as_object,
    single_document,
    to_compact_json,
    utf8_text,
)
from tidemark.functions.text import (
    all_failures,
    first_failure,
    is_blank,
    is_null_or_empty,
    is_valid_key,
    whole_match,
)
from tidemark.functions.times import (
    contract_time_text,
    millis_between,
    ntz_as_utc,
    parse_offset_time,
    utc_day,
    utc_wall,
)

__all__ = [
    "JSON_WRITE_OPTIONS",
    "all_failures",
    "as_object",
    "contract_time_text",
    "first_failure",
    "is_blank",
    "is_null_or_empty",
    "is_valid_key",
    "millis_between",
    "ntz_as_utc",
    "parse_offset_time",
    "single_document",
    "to_compact_json",
    "utc_day",
    "utc_wall",
    "utf8_text",
    "whole_match",
]
