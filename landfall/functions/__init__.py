"""Column functions: timestamp parsing, batch ids, interval arithmetic, validity."""

from landfall.functions.timestamps import (
    batch_id,
    interval_start,
    is_instant_text,
    parse_instant,
    to_instant,
)
from landfall.functions.validity import (
    bind_field,
    field_count_ok,
    record_valid,
    required_ok,
    timestamps_ok,
)

__all__ = [
    "batch_id",
    "bind_field",
    "field_count_ok",
    "interval_start",
    "is_instant_text",
    "parse_instant",
    "record_valid",
    "required_ok",
    "timestamps_ok",
    "to_instant",
]
