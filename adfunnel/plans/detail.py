"""Detail tables: one funnel stage of the raw log each.

Each builder is ``log -> DataFrame`` over all days it is given; restricting to
some days is a filter the caller adds (or passes as ``days``), which Catalyst
pushes into the scan.  Detail jobs keep repeated rows and reject nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adfunnel.functions.idcard import age_from_idcard, gender_from_idcard
from adfunnel.functions.payload import is_json_object, with_payload_values
from adfunnel.model import (
    BASE_COLUMNS,
    CUSTOMER_PAYLOAD_KEYS,
    CUSTOMER_SCHEMA,
    DEFAULT_AS_OF_YEAR,
    EVENT_SCHEMA,
    REGISTER_PAYLOAD_KEY,
    REGISTER_SCHEMA,
    STAGE_CLICK,
    STAGE_EXPOSURE,
    STAGE_REGISTER,
    STAGE_TARGET,
)
from adfunnel.operators.filters import filter_stage


def customer_detail(
    log: DataFrame, days: Sequence[str] | None = None, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Stage-01 rows with eight payload attributes, age and gender (``dw_customer``).

    The payload is validated once per row and each attribute is read with a
    first-value-wins lookup; age and gender come from ``idcard``.
    """
    rows = filter_stage(log, STAGE_TARGET, days)
    attrs = with_payload_values(rows, CUSTOMER_PAYLOAD_KEYS)
    out = attrs.withColumn("age", age_from_idcard("idcard", as_of_year)).withColumn(
        "gender", gender_from_idcard("idcard")
    )
    return out.select(*CUSTOMER_SCHEMA.fieldNames())


def event_detail(log: DataFrame, code: str, days: Sequence[str] | None = None) -> DataFrame:
    """Rows of one stage without the payload: base columns, ``ct``, ``bdp_day``."""
    return filter_stage(log, code, days).select(*EVENT_SCHEMA.fieldNames())


def exposure_detail(log: DataFrame, days: Sequence[str] | None = None, code: str = STAGE_EXPOSURE) -> DataFrame:
    """Exposure detail (``dw_exposure``): stage-03 rows.

    ``code="06"`` reproduces historical exposure tables, which were built by
    filtering on the registration code by mistake.
    """
    return event_detail(log, code, days)


def click_detail(log: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """Click detail (``dw_click``): stage-04 rows."""
    return event_detail(log, STAGE_CLICK, days)


def register_detail(log: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """Registration detail (``dw_register``): stage-06 rows with ``user_register`` first."""
    rows = filter_stage(log, STAGE_REGISTER, days)
    return with_payload_values(rows, [REGISTER_PAYLOAD_KEY]).select(*REGISTER_SCHEMA.fieldNames())


def all_customer_detail(
    log: DataFrame, history: DataFrame | None, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Customer detail of every log day plus previously written history rows.

    This is the customer side of every profile join: an event matches
    customer rows of any day, earlier or later.
    """
    built = customer_detail(log, None, as_of_year)
    if history is None:
        return built
    return built.unionByName(history.select(*CUSTOMER_SCHEMA.fieldNames()))


def valid_payload(log: DataFrame) -> DataFrame:
    """The log with a boolean ``payload_ok`` column (exactly one JSON object)."""
    return log.withColumn("payload_ok", is_json_object("exts"))
