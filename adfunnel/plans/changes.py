"""What changed between two builds of the marts, to update copies kept elsewhere without a full reload."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.model import DAY
from adfunnel.operators.filters import filter_days
from adfunnel.operators.slots import SLOT, deal_by_day
from adfunnel.plans.mart_schemas import MART_SCHEMAS
from adfunnel.plans.warehouse import EVENT_COUNTS
from adfunnel.sources.stores import Tables

CHANGE = "change"
ADDED, REMOVED, CHANGED = "added", "removed", "changed"

# All columns that hold counts or shares; the others are dimensions.
MEASURES = {"user_count", "age_range_count", "exposure_share", *EVENT_COUNTS.values()}
DIMENSIONS = ("sources", "channels", "device_type", "age_range", "gender", "area_code", "aid")


def mart_keys(name: str) -> list[str]:
    """The columns that identify a row of a mart."""
    return [c for c in MART_SCHEMAS[name].names if c not in MEASURES]


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key that only one table has or whose other columns differ: ``new``'s columns and ``change``.

    Keys are unique in each table, and a null equals a null.  Removed rows have
    nulls beside their key.  Both tables are grouped once, together, in few
    tasks a day, so that the changes can be written as they are.
    """
    values = [c for c in new.columns if c not in keys]
    sides = old.select(*new.columns, F.lit(False).alias("_new")).unionAll(new.select("*", F.lit(True).alias("_new")))
    pairs = deal_by_day(sides, keys).groupBy(SLOT, *keys).agg(
        F.bool_or(~F.col("_new")).alias("_in_old"),
        F.bool_or("_new").alias("_in_new"),
        *(F.max(F.when(~F.col("_new"), F.col(c))).alias(f"_old_{c}") for c in values),
        *(F.max(F.when(F.col("_new"), F.col(c))).alias(c) for c in values),
    )
    change = F.when(~F.col("_in_old"), ADDED).when(~F.col("_in_new"), REMOVED)
    for c in values:
        change = change.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), CHANGED)
    return pairs.withColumn(CHANGE, change).where(F.col(CHANGE).isNotNull()).select(*new.columns, CHANGE)


def apply_changes(tables: Tables, name: str, schema: T.StructType, changes: DataFrame, keys: list[str]) -> list[str]:
    """Apply stored ``changes`` to a table and return the days rewritten; others are not read.

    Applying the same changes again alters nothing, so a stopped run can be repeated.
    """
    days = sorted(r[0] for r in changes.select(DAY).distinct().collect())
    if days:
        kept = filter_days(tables.read(name, schema), days).withColumn(CHANGE, F.lit(None).cast("string"))
        both = deal_by_day(kept.unionByName(changes.select(*schema.names, CHANGE)), keys)
        values = [c for c in schema.names if c not in keys]
        # A key has one row in each table at most; that of the changes counts.
        newest = {c: (F.max(F.when(F.col(CHANGE).isNotNull(), F.col(c))), F.max(F.when(F.col(CHANGE).isNull(), F.col(c)))) for c in values}
        found = both.groupBy(SLOT, *keys).agg(
            F.max(CHANGE).alias(CHANGE), *(side.alias(f"_{i}_{c}") for c, sides in newest.items() for i, side in enumerate(sides))
        )
        rows = found.where(~F.col(CHANGE).eqNullSafe(REMOVED)).select(
            *keys, *(F.when(F.col(CHANGE).isNotNull(), F.col(f"_0_{c}")).otherwise(F.col(f"_1_{c}")).alias(c) for c in values)
        )
        tables.replace_days(rows, name, schema, days, laid_out=True)
    return days


def store_mart_changes(old: Tables, new: Tables, changes: Tables) -> None:
    """Write the changes from ``old`` to ``new`` into an empty store, a table for each mart."""
    for name, schema in MART_SCHEMAS.items():
        found = table_changes(old.read(name, schema), new.read(name, schema), mart_keys(name))
        changes.replace_days(found, name, changes_schema(name), [], laid_out=True)


def changes_schema(name: str) -> T.StructType:
    return T.StructType([*MART_SCHEMAS[name].fields, T.StructField(CHANGE, T.StringType())])


def apply_mart_changes(copy: Tables, changes: Tables) -> dict[str, list[str]]:
    """Bring a copy of the old marts up to date; returns the days rewritten per mart."""
    return {
        name: apply_changes(copy, name, schema, changes.read(name, changes_schema(name)), mart_keys(name))
        for name, schema in MART_SCHEMAS.items()
    }


def mart_changes_report(changes: Tables) -> DataFrame:
    """The stored changes of all marts in one table; dimensions and measures that a mart lacks are null."""
    reports = []
    for name, schema in MART_SCHEMAS.items():
        def column(source: str, alias: str, kind: str):
            return (F.col(source) if source in schema.names else F.lit(None)).cast(kind).alias(alias)

        reports.append(
            changes.read(name, changes_schema(name)).select(
                F.lit(name).alias("table_name"),
                DAY,
                *(column(c, c, "int" if c == "gender" else "string") for c in DIMENSIONS),
                CHANGE,
                column("user_count", "user_count", "bigint"),
                column(EVENT_COUNTS[name], "event_count", "bigint"),
                column("exposure_share", "event_share", "double"),
            )
        )
    return reduce(DataFrame.unionAll, reports)
