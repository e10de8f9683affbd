"""Column expressions shared by the sources and operators."""

from flightdeck.functions.conversion import (
    avoids,
    blank_to_null,
    is_missing_text,
    strip_space,
    to_flight_date,
    to_int_id,
)

__all__ = [
    "avoids",
    "blank_to_null",
    "is_missing_text",
    "strip_space",
    "to_flight_date",
    "to_int_id",
]
