"""Declared schemas of the stored tables.

Reports rely on these names and types; ``conform`` checks a DataFrame against
them before it is written or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TELEMETRY_INDEX = _struct(
    ("wellbore_id", _L), ("record_id", _I), ("id", _L), ("date", _TS), ("depth", _D))
TELEMETRY_VALUES = _struct(
    ("wellbore_id", _L), ("record_id", _I), ("idx_id", _L), ("mnemonic", _S),
    ("value", _D), ("value_str", _S))
WELLS = _struct(
    ("id", _L), ("name", _S), ("wellbore_id", _L), ("source_id", _L),
    ("created_date", _TS), ("modified_date", _TS), ("timeshift", _I),
    ("logs_offset", _S), ("timezone", _S), ("alias", _S), ("external_id", _S))
RIG_SOURCES = _struct(("id", _L), ("product_key", _S), ("type_id", _I))
ACTIVITY_CODES = _struct(("id", _I), ("name_ru", _S))
CHANNEL_CATALOG = _struct(
    ("source_type_id", _I), ("record_id", _I), ("param_num", _I), ("mnemonic", _S),
    ("name_ru", _S), ("name_en", _S), ("unit_ru", _S), ("unit_en", _S),
    ("default_unit_ru", _S), ("default_unit_en", _S))
PORTAL_USERS = _struct(
    ("id", _L), ("network_id", _I), ("name", _S), ("email", _S), ("group_id", _I),
    ("role", _I), ("last_name", _S), ("first_name", _S), ("patr_name", _S),
    ("lang", _S), ("organization", _S), ("position", _S), ("tel", _S), ("removed", _I))
USER_GROUPS = _struct(("id", _I), ("network_id", _I), ("name", _S))
USER_LOG = _struct(
    ("seq", _L), ("user_id", _L), ("event_id", _I), ("date", _L),
    ("wellbore_id", _L), ("data", _S))
LAS_FILES = _struct(
    ("path", _S), ("modification_time", _TS), ("length", _L), ("content", T.BinaryType()))
VIDEO_FILES = _struct(
    ("path", _S), ("volume", _S), ("length", _L), ("md5", _S), ("modification_time", _TS))
SERVER_SHEET = _struct(("row_no", _L), ("cells", T.ArrayType(_S)))

TABLES: dict[str, T.StructType] = {
    "telemetry_index": TELEMETRY_INDEX,
    "telemetry_values": TELEMETRY_VALUES,
    "wells": WELLS,
    "rig_sources": RIG_SOURCES,
    "activity_codes": ACTIVITY_CODES,
    "channel_catalog": CHANNEL_CATALOG,
    "portal_users": PORTAL_USERS,
    "user_groups": USER_GROUPS,
    "user_log": USER_LOG,
    "las_files": LAS_FILES,
    "video_files": VIDEO_FILES,
    "server_sheet": SERVER_SHEET,
}


class SchemaMismatch(ValueError):
    """A DataFrame lacks a declared column or carries it with another type."""


def check(df: DataFrame, schema: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check ``df`` against ``schema`` and keep the declared columns in order."""
    check(df, schema)
    return df.select(*[field.name for field in schema.fields])
