"""Column expressions shared by the operators; all run inside the JVM."""

from sensorcast.functions.text import (
    NUMBER_PATTERN,
    is_number,
    strip_ws,
    to_double,
    value_text,
)
from sensorcast.functions.time import bucket_of, slice_of, stamp_ms, tick_of

__all__ = [
    "NUMBER_PATTERN",
    "is_number",
    "strip_ws",
    "to_double",
    "value_text",
    "bucket_of",
    "slice_of",
    "stamp_ms",
    "tick_of",
]
