"""Declared schemas of the six marts, in column order."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


CUSTOMER_SOURCES_SCHEMA = _schema(
    ("sources", _S), ("channels", _S), ("device_type", _S), ("user_count", _L), ("total_count", _L), ("bdp_day", _S)
)
CUSTOMER_CUBE_SCHEMA = _schema(
    ("sources", _S), ("channels", _S), ("device_type", _S), ("age_range", _S), ("gender", _I),
    ("area_code", _S), ("age_range_count", _L), ("total_count", _L), ("bdp_day", _S)
)
EXPOSURE_SOURCES_SCHEMA = _schema(
    ("sources", _S), ("channels", _S), ("device_type", _S), ("exposure_count", _L), ("exposure_share", _D),
    ("bdp_day", _S)
)
EXPOSURE_CUBE_SCHEMA = _schema(
    ("sources", _S), ("channels", _S), ("device_type", _S), ("age_range", _S), ("gender", _I),
    ("area_code", _S), ("exposure_count", _L), ("exposure_share", _D), ("bdp_day", _S)
)
REGISTER_USERS_SCHEMA = _schema(
    ("device_type", _S), ("sources", _S), ("channels", _S), ("register_count", _L), ("bdp_day", _S)
)
CLICK_CUBE_SCHEMA = _schema(
    ("sources", _S), ("channels", _S), ("age_range", _S), ("aid", _S), ("click_count", _L), ("bdp_day", _S)
)

MART_SCHEMAS = {
    "dm_customer_sources": CUSTOMER_SOURCES_SCHEMA,
    "dm_customer_cube": CUSTOMER_CUBE_SCHEMA,
    "dm_exposure_sources": EXPOSURE_SOURCES_SCHEMA,
    "dm_exposure_cube": EXPOSURE_CUBE_SCHEMA,
    "dm_register_users": REGISTER_USERS_SCHEMA,
    "dm_click_cube": CLICK_CUBE_SCHEMA,
}
