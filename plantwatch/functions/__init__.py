"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from plantwatch.functions.text import blank_to_null, clean_text, exact_or_null, strip_space
from plantwatch.functions.wire import (
    decimal_text_as_float,
    event_time,
    is_decimal_text,
    is_whole_number_text,
    whole_number_text_as_int,
    wire_field,
    wire_fields,
)
from plantwatch.functions.rules import signal_flag, vote_flag, wiring_flag

__all__ = [
    "blank_to_null",
    "clean_text",
    "decimal_text_as_float",
    "event_time",
    "exact_or_null",
    "is_decimal_text",
    "is_whole_number_text",
    "signal_flag",
    "strip_space",
    "vote_flag",
    "whole_number_text_as_int",
    "wire_field",
    "wire_fields",
    "wiring_flag",
]
