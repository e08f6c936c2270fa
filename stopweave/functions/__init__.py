"""Column expressions used by the operators: text, numbers, JSON and time."""

from .json import json_shape
from .numbers import key_value, number_is_valid, number_value
from .text import decode_entities, html_text, last_token, strip_tags, ustrip
from .time import local_date, seconds_between, window_start

__all__ = [
    "decode_entities",
    "html_text",
    "json_shape",
    "key_value",
    "last_token",
    "local_date",
    "number_is_valid",
    "number_value",
    "seconds_between",
    "strip_tags",
    "ustrip",
    "window_start",
]
