"""Marts as SQL functions that return a table."""

from __future__ import annotations

from adfunnel.model import DAY
from adfunnel.plans.mart_schemas import MART_SCHEMAS
from adfunnel.sources.stores import NamedTables


def register_mart_functions(tables: NamedTables) -> list[str]:
    """Register a function for each mart of ``tables`` in its session; returns their names.

    ``SELECT * FROM dm_click_cube_days('20260301', '20260307')`` gives the mart's
    rows of these days, first and last included; without a last day, those of one
    day.  The days reach the scan, so no others are read.
    """
    names = []
    for mart, schema in MART_SCHEMAS.items():
        names.append(f"{mart}_days")
        typed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        columns = ", ".join(f"`{c}`" for c in schema.names)
        tables.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {names[-1]}(first_day STRING, last_day STRING DEFAULT NULL) "
            f"RETURNS TABLE ({typed}) RETURN SELECT {columns} FROM {tables.name(mart)} "
            f"WHERE `{DAY}` BETWEEN first_day AND coalesce(last_day, first_day)"
        )
    return names
