"""Ingest raw leg and passenger exports: bind by name, validate, convert.

Raw exports carry every column as text under the source's own names
(``passengerId``, ``flightId``, ``from``, ``to``, ``date`` for legs;
``passengerId``, ``firstName``, ``lastName`` for passengers). Columns are
found by exact, case-sensitive name in any order; extra columns are kept.
The typed tables use snake_case names:

legs        passenger_id int, flight_id int, origin string, destination string, flight_date date
passengers  passenger_id int, first_name string, last_name string
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.conversion import blank_to_null, to_flight_date, to_int_id

LEG_TABLE = "flight_legs"
PASSENGER_TABLE = "passengers"
ARRIVAL_TABLE = "leg_arrivals"

# Raw column name -> typed column name, in output order.
LEG_COLUMNS = {
    "passengerId": "passenger_id",
    "flightId": "flight_id",
    "from": "origin",
    "to": "destination",
    "date": "flight_date",
}
PASSENGER_COLUMNS = {
    "passengerId": "passenger_id",
    "firstName": "first_name",
    "lastName": "last_name",
}
LEG_ID_COLUMNS = ("passengerId", "flightId")
PASSENGER_ID_COLUMNS = ("passengerId",)

LEGS_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.IntegerType()),
        T.StructField("flight_id", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("flight_date", T.DateType()),
    ]
)
PASSENGERS_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)


# Comma-separated exports: header row, quotes doubled inside quoted values
# (RFC 4180), white space kept, no type inference.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class SchemaError(ValueError):
    """A raw table lacks a required column or has an unusable id type."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(
    spark: SparkSession, path: str, fmt: str | None = None, line_breaks: bool = False
) -> DataFrame:
    """Read a raw export as stored.

    CSV files are read with a header and without type inference, so every
    column stays text and binds by its header name. Set ``line_breaks`` if
    quoted values hold line breaks; Spark then reads each file in one task
    instead of splitting it. Other formats (Parquet by
    default) keep their own schema.
    """
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.options(**CSV_READ_OPTIONS, multiLine=line_breaks).csv(path)
    return spark.read.format(fmt).load(path)


def _usable_id_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.IntegralType))


def schema_problems(
    schema: T.StructType, required: Iterable[str], id_columns: Iterable[str]
) -> list[tuple[str, str]]:
    """List ``(column, problem)`` for a schema, problem being 'missing' or 'wrong type'.

    Names are compared exactly (case-sensitive). Only id columns are type
    checked; they must be text or an integer type. Extra columns are fine.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name in required:
        if name not in fields:
            problems.append((name, "missing"))
        elif name in id_columns and not _usable_id_type(fields[name]):
            problems.append((name, "wrong type"))
    return problems


def require_columns(
    df: DataFrame, required: Iterable[str], id_columns: Iterable[str], table: str
) -> None:
    """Raise :class:`SchemaError` naming every missing or wrongly typed column."""
    problems = schema_problems(df.schema, required, id_columns)
    if problems:
        detail = ", ".join(f"{col} ({problem})" for col, problem in problems)
        raise SchemaError(f"table {table}: {detail}")


def _snake(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def _raw(df: DataFrame, name: str):
    # Backquotes keep reserved words such as `from` and `to` as plain names.
    return F.col(f"`{name}`")


def typed_legs(raw: DataFrame, table: str = LEG_TABLE, keep_extra: bool = True) -> DataFrame:
    """Validate a raw leg table and convert it to the typed leg schema.

    One output row per input row. Columns beyond the required five are kept,
    renamed to snake_case (``receivedAt`` becomes ``received_at``), unchanged.
    """
    require_columns(raw, LEG_COLUMNS, LEG_ID_COLUMNS, table)
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = [
        to_int_id(_raw(raw, "passengerId"), types["passengerId"]).alias("passenger_id"),
        to_int_id(_raw(raw, "flightId"), types["flightId"]).alias("flight_id"),
        blank_to_null(_raw(raw, "from")).alias("origin"),
        blank_to_null(_raw(raw, "to")).alias("destination"),
        to_flight_date(_raw(raw, "date"), types["date"]).alias("flight_date"),
    ]
    if keep_extra:
        cols += [_raw(raw, n).alias(_snake(n)) for n in raw.columns if n not in LEG_COLUMNS]
    return raw.select(*cols)


def typed_passengers(
    raw: DataFrame, table: str = PASSENGER_TABLE, keep_extra: bool = False
) -> DataFrame:
    """Validate a raw passenger table and convert it to the typed passenger schema.

    With ``keep_extra`` the further columns follow unchanged, under their own names.
    """
    require_columns(raw, PASSENGER_COLUMNS, PASSENGER_ID_COLUMNS, table)
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = [
        to_int_id(_raw(raw, "passengerId"), types["passengerId"]).alias("passenger_id"),
        blank_to_null(_raw(raw, "firstName")).alias("first_name"),
        blank_to_null(_raw(raw, "lastName")).alias("last_name"),
    ]
    if keep_extra:
        cols += [_raw(raw, n) for n in raw.columns if n not in PASSENGER_COLUMNS]
    return raw.select(*cols)


def only_leg_columns(legs: DataFrame) -> DataFrame:
    """Project a typed leg table onto the five leg columns."""
    return legs.select(*LEG_COLUMNS.values())


def reader(spark: SparkSession, tables_dir: str) -> Mapping[str, DataFrame]:
    """Lazily typed views of the three tables found in a folder of Parquet tables."""

    class _Tables(dict):
        def __missing__(self, key):
            if key == "legs":
                value = only_leg_columns(
                    typed_legs(read_raw(spark, table_path(tables_dir, LEG_TABLE)))
                )
            elif key == "passengers":
                value = typed_passengers(read_raw(spark, table_path(tables_dir, PASSENGER_TABLE)))
            elif key == "arrivals":
                value = typed_legs(
                    read_raw(spark, table_path(tables_dir, ARRIVAL_TABLE)), table=ARRIVAL_TABLE
                )
            else:
                raise KeyError(key)
            self[key] = value
            return value

    return _Tables()
