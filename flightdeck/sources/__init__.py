"""Readers and schema contracts for the leg and passenger tables."""

from flightdeck.sources.tables import (
    ARRIVAL_TABLE,
    LEG_COLUMNS,
    LEG_ID_COLUMNS,
    LEG_TABLE,
    PASSENGER_COLUMNS,
    PASSENGER_ID_COLUMNS,
    PASSENGER_TABLE,
    SchemaError,
    read_raw,
    require_columns,
    schema_problems,
    table_path,
    typed_legs,
    typed_passengers,
)

__all__ = [
    "ARRIVAL_TABLE",
    "LEG_COLUMNS",
    "LEG_ID_COLUMNS",
    "LEG_TABLE",
    "PASSENGER_COLUMNS",
    "PASSENGER_ID_COLUMNS",
    "PASSENGER_TABLE",
    "SchemaError",
    "read_raw",
    "require_columns",
    "schema_problems",
    "table_path",
    "typed_legs",
    "typed_passengers",
]
