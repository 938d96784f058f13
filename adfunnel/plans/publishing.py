"""Publishing a rebuilt warehouse only if its marts account for every detail row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from adfunnel.model import ALL_TABLES, DAY
from adfunnel.operators.filters import filter_days
from adfunnel.plans.runs import TABLE_SCHEMAS
from adfunnel.plans.warehouse import table_totals
from adfunnel.sources.releases import Releases, ReleaseTables
from adfunnel.sources.stores import Tables

# Marts whose events of a day are the rows of a detail table, each counted once.
COUNTED_ONCE = {
    "dm_customer_sources": "dw_customer",
    "dm_customer_cube": "dw_customer",
    "dm_exposure_sources": "dw_exposure",
    "dm_register_users": "dw_register",
}
PUBLISHED_SCHEMAS = {name: TABLE_SCHEMAS[name] for name in ALL_TABLES}


def miscounted_days(tables: Tables, history: DataFrame) -> DataFrame:
    """Days on which a mart does not count each detail row once: ``table_name, bdp_day, counted, expected``.

    Customer marts also count rows of ``history`` on days that customer detail covers.
    """
    totals = table_totals(tables, sorted({*COUNTED_ONCE, *COUNTED_ONCE.values()}))
    # One row a table and day.
    days = sorted({r[0] for r in totals.select(DAY).distinct().collect()})
    past = filter_days(history, days).groupBy(DAY).agg(F.count("*").alias("n"))
    sides = []
    for mart, source in COUNTED_ONCE.items():
        sides.append(totals.where(F.col("table_name") == mart).select(F.lit(mart).alias("table_name"), DAY, "event_total", F.lit(0)))
        sides.append(totals.where(F.col("table_name") == source).select(F.lit(mart), DAY, F.lit(0), "row_count"))
        if source == "dw_customer":
            sides.append(past.select(F.lit(mart), DAY, F.lit(0), "n"))
    both = reduce(DataFrame.unionAll, sides).toDF("table_name", DAY, "counted", "expected")
    sums = both.groupBy("table_name", DAY).agg(F.sum("counted").alias("counted"), F.sum("expected").alias("expected"))
    return sums.where("counted <> expected")


def publish_checked(releases: Releases, build: ReleaseTables, history: DataFrame) -> list[Row]:
    """Publish all tables of ``build``, or none if a mart miscounts; returns the miscounted days, one row a mart and day."""
    faults = miscounted_days(build, history).orderBy("table_name", DAY).collect()
    if not faults:
        releases.publish(build)
    return faults
