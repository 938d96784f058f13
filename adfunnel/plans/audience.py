"""Audiences of people: subtotals at every level, return between periods, and people to reach again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.model import DAY, PLACEHOLDER_DEVICE, SESSION, STAGE_CLICK, STAGE_REGISTER, STATUS, UNKNOWN_IDCARD
from adfunnel.operators.metrics import count_non_null, count_rows
from adfunnel.plans.approx import THETA_LG_NOM_ENTRIES
from adfunnel.plans.marts import with_age_range
from adfunnel.plans.runs import day_range

SUBTOTAL_DIMS = ("sources", "channels", "device_type", "age_range", "gender")

# One sketch of people per day and source.
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("sources", T.StringType()), T.StructField("people", T.BinaryType()), T.StructField(DAY, T.StringType())]
)


def names_someone(idcard: Column | str) -> Column:
    """Whether a personal id is one person's, rather than missing or a placeholder."""
    return ~F.coalesce(F.col(idcard) if isinstance(idcard, str) else idcard, F.lit("")).isin("", UNKNOWN_IDCARD)


def customer_cube_subtotals(customers: DataFrame) -> DataFrame:
    """Distinct people and events per day for every subset of five dimensions.

    ``level`` names the dimensions of a row's subset; the others are NULL.
    A person with one combination of values on a day counts once at every
    level, so such people are counted by combination, and only these counts are
    repeated once per level.  The rows of others are repeated themselves.  They
    lie in one task per person and day, which finds a level's repeated values
    without moving them.
    """
    people = with_age_range(customers).groupBy(DAY, *SUBTOTAL_DIMS, "idcard").agg(count_rows().alias("n"))
    # A level has a bit for each of its dimensions; ``_all`` rows stand for all levels.
    finest = 2 ** len(SUBTOTAL_DIMS) - 1
    every = F.sequence(F.lit(0), F.lit(finest))
    has = [F.col("_level").bitwiseAND(2**i) != 0 for i in range(len(SUBTOTAL_DIMS))]
    dims = [F.when(kept, F.col(c)).alias(c) for kept, c in zip(has, SUBTOTAL_DIMS)]

    alone = people.withColumn("_all", F.count("*").over(Window.partitionBy(DAY, "idcard")) == 1)
    repeated = alone.withColumn("_level", F.explode(F.when(F.col("_all"), F.array(F.lit(finest))).otherwise(every)))
    persons = repeated.select(DAY, "idcard", "_all", "_level", *dims, "n").groupBy(DAY, "idcard", "_all", "_level", *SUBTOTAL_DIMS).agg(F.sum("n").alias("n"))
    counts = persons.groupBy(DAY, "_all", "_level", *SUBTOTAL_DIMS).agg(count_non_null("idcard").alias("users"), F.sum("n").alias("n"))
    levels = counts.withColumn("_level", F.explode(F.when(F.col("_all"), every).otherwise(F.array("_level"))))
    totals = levels.select(DAY, "_level", *dims, "users", "n").groupBy(DAY, "_level", *SUBTOTAL_DIMS).agg(
        F.sum("users").alias("user_count"), F.sum("n").alias("total_count")
    )
    level = F.concat_ws(",", *(F.when(kept, F.lit(c)) for kept, c in zip(has, SUBTOTAL_DIMS)))
    return totals.select(DAY, level.alias("level"), *SUBTOTAL_DIMS, "user_count", "total_count")


def day_summaries(customers: DataFrame) -> DataFrame:
    """A theta sketch of the people that each source reached on each day.

    Sketches have a bounded size and can be united, so any period is answered
    from them, and a new day adds its own without touching others.
    """
    known = customers.where(names_someone("idcard"))
    return known.groupBy("sources", DAY).agg(F.theta_sketch_agg("idcard", THETA_LG_NOM_ENTRIES).alias("people"))


def audience_return(summaries: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """People that each source reached in one period and in a later one, for every two ``periods``.

    A period is its first and its last day.  Estimates come from the stored
    ``summaries`` of the days alone.
    """
    days = [(begin, day) for begin, end in periods for day in day_range(begin, end, include_end=True)]
    reached = (
        summaries.join(F.broadcast(summaries.sparkSession.createDataFrame(days, f"begin string, {DAY} string")), DAY)
        .groupBy("sources", "begin")
        .agg(F.theta_union_agg("people", THETA_LG_NOM_ENTRIES).alias("people"))
    )
    first, second = (reached.select(F.col("sources").alias(f"{n}_source"), F.col("begin").alias(f"{n}_begin"), F.col("people").alias(n)) for n in ("first", "second"))
    pairs = first.join(second, F.col("first_source").eqNullSafe(F.col("second_source")) & (F.col("first_begin") < F.col("second_begin")))
    size = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("double").alias(name)
    return pairs.select(
        F.col("first_source").alias("sources"), "first_begin", "second_begin",
        size("first", "people_first"), size("second", "people_second"),
        size(F.theta_intersection("first", "second"), "people_both"),
        size(F.theta_union("first", "second", THETA_LG_NOM_ENTRIES), "people_either"),
    )


def session_owners(customers: DataFrame) -> DataFrame:
    """Sessions whose customer rows name exactly one person, with that ``idcard``; shared ones have no owner."""
    named = customers.where(names_someone("idcard") & F.col(SESSION).isNotNull())
    owners = named.groupBy(SESSION).agg(F.min("idcard").alias("idcard"), F.max("idcard").alias("_last"))
    return owners.where(F.col("idcard") == F.col("_last")).drop("_last")


def retargeting_audience(log: DataFrame, customers: DataFrame) -> DataFrame:
    """People who clicked and never registered, with the devices they clicked on.

    Clicks are summed per session and device first, so that a hot session
    joins its owner as a few rows.
    """
    owners = session_owners(customers)
    clicks = log.where(F.col(STATUS) == STAGE_CLICK).groupBy(SESSION, "device_num").agg(count_rows().alias("n"), F.max(DAY).alias("last"))
    registered = log.where(F.col(STATUS) == STAGE_REGISTER).select(SESSION).distinct().join(owners, SESSION).select("idcard").distinct()
    known = clicks.where(F.col("device_num") != PLACEHOLDER_DEVICE).join(owners, SESSION).join(registered, "idcard", "left_anti")
    return known.groupBy("idcard", "device_num").agg(F.sum("n").alias("clicks"), F.max("last").alias("last_click_day"))
