"""Column expressions and small DataFrame helpers shared by every layer."""

from logweave.functions.fields import split_fields, split_tokens
from logweave.functions.numbers import parse_int, parse_long, is_int_text, is_long_text
from logweave.functions.times import format_minute, normalize_log_times, parse_log_time, time_bin
from logweave.functions.ordinals import with_position

__all__ = [
    "split_fields",
    "split_tokens",
    "parse_int",
    "parse_long",
    "is_int_text",
    "is_long_text",
    "format_minute",
    "normalize_log_times",
    "parse_log_time",
    "time_bin",
    "with_position",
]
