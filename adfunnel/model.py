"""Data model: table schemas, stage codes, payload keys and age bands."""

from __future__ import annotations

from pyspark.sql import types as T

# Funnel stage codes as written in ``release_status``.
STAGE_NOT_TARGET = "00"
STAGE_TARGET = "01"
STAGE_BID = "02"
STAGE_EXPOSURE = "03"
STAGE_CLICK = "04"
STAGE_ARRIVAL = "05"
STAGE_REGISTER = "06"

# All valid stage codes, in funnel order; anything else is an invalid code.
STAGE_CODES = ("00", "01", "02", "03", "04", "05", "06")

# Age bands: (band code, lowest age, highest age), inclusive.  Any other age,
# and NULL, maps to the empty band "".
AGE_BANDS = (
    ("1", 1, 17),
    ("2", 18, 25),
    ("3", 26, 35),
    ("4", 36, 45),
    ("5", 46, 100),
)
NO_AGE_BAND = ""

# Year used to turn a birth year into an age.  Fixed so reruns are repeatable.
DEFAULT_AS_OF_YEAR = 2026

# Payload (``exts``) keys lifted into customer detail, in column order.
CUSTOMER_PAYLOAD_KEYS = (
    "idcard",
    "area_code",
    "longitude",
    "latitude",
    "matter_id",
    "model_code",
    "model_version",
    "aid",
)
# Payload key lifted into registration detail.
REGISTER_PAYLOAD_KEY = "user_register"

# Placeholder values that identify nobody.
PLACEHOLDER_DEVICE = "000000000000000"
UNKNOWN_IDCARD = "unknown"

DAY = "bdp_day"
SESSION = "release_session"
STATUS = "release_status"

# Columns every detail table carries first.
BASE_COLUMNS = ("release_session", "release_status", "device_num", "device_type", "sources", "channels")

LOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BASE_COLUMNS]
    + [
        T.StructField("exts", T.StringType()),
        T.StructField("ct", T.LongType()),
        T.StructField("bdp_day", T.StringType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BASE_COLUMNS]
    + [
        T.StructField("idcard", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_PAYLOAD_KEYS[1:]]
    + [T.StructField("ct", T.LongType()), T.StructField("bdp_day", T.StringType())]
)

EVENT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BASE_COLUMNS]
    + [T.StructField("ct", T.LongType()), T.StructField("bdp_day", T.StringType())]
)

REGISTER_SCHEMA = T.StructType(
    [T.StructField("user_register", T.StringType())] + list(EVENT_SCHEMA.fields)
)

STAGE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("release_status", T.StringType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("funnel_step", T.IntegerType()),
    ]
)

# Dimensions of each mart, in output column order (``bdp_day`` comes last).
CUSTOMER_SOURCES_DIMS = ("sources", "channels", "device_type")
CUSTOMER_CUBE_DIMS = ("sources", "channels", "device_type", "age_range", "gender", "area_code")
EXPOSURE_SOURCES_DIMS = ("sources", "channels", "device_type")
EXPOSURE_CUBE_DIMS = CUSTOMER_CUBE_DIMS
REGISTER_USERS_DIMS = ("device_type", "sources", "channels")
CLICK_CUBE_DIMS = ("sources", "channels", "age_range", "aid")

# Names of the tables a full run writes, detail tables first.
DETAIL_TABLES = ("dw_customer", "dw_exposure", "dw_click", "dw_register")
MART_TABLES = (
    "dm_customer_sources",
    "dm_customer_cube",
    "dm_exposure_sources",
    "dm_exposure_cube",
    "dm_register_users",
    "dm_click_cube",
)
ALL_TABLES = DETAIL_TABLES + MART_TABLES
