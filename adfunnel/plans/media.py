"""Reports for media buying: what clicks cost, which audiences overlap, how often to show ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.payload import with_payload_values
from adfunnel.model import (
    DAY,
    LOG_SCHEMA,
    PLACEHOLDER_DEVICE,
    SESSION,
    STAGE_BID,
    STAGE_CLICK,
    STAGE_EXPOSURE,
    STAGE_REGISTER,
    STATUS,
    UNKNOWN_IDCARD,
)
from adfunnel.operators.metrics import count_rows

PRICE_KEY = "bid_price"
PLAIN_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
# Exact, so that sums do not depend on the order of rows; only prices with more digits are added up as doubles.
PRICE_TYPE = "decimal(28,12)"
FITS_PRICE_TYPE = r"\A0*[0-9]{1,16}(\.[0-9]{1,12}0*)?\z"


def bid_costs_daily(log: DataFrame) -> DataFrame:
    """Value of won bids per day, source and channel, with the cost per click and per registration.

    A bid is won when its session has an exposure on any day.  Re-sent copies
    of a row count once.  Rows are summed per session before they meet the
    exposed sessions, so a hot session joins as one row per group.
    """
    group = [DAY, "sources", "channels"]
    rows = log.where(F.col(STATUS).isin(STAGE_BID, STAGE_CLICK, STAGE_REGISTER)).select(*LOG_SCHEMA.names).distinct()
    bid = F.col(STATUS) == STAGE_BID
    text = F.when(bid & F.col(PRICE_KEY).rlike(PLAIN_DECIMAL), F.col(PRICE_KEY))
    fits = text.rlike(FITS_PRICE_TYPE)
    per_session = with_payload_values(rows, [PRICE_KEY]).withColumn("price", text).groupBy(*group, SESSION).agg(
        F.count_if(bid).alias("bids"),
        F.count_if(bid & F.col("price").isNull()).alias("unpriced"),
        F.sum(F.when(fits, text.try_cast(PRICE_TYPE))).alias("value"),
        F.sum(F.when(~fits, text.cast("double"))).alias("long_value"),
        F.count_if(F.col(STATUS) == STAGE_CLICK).alias("clicks"),
        F.count_if(F.col(STATUS) == STAGE_REGISTER).alias("registrations"),
    )
    exposed = log.where((F.col(STATUS) == STAGE_EXPOSURE) & F.col(SESSION).isNotNull()).select(SESSION).distinct()
    won = lambda column: F.coalesce(F.sum(F.when(F.col("exposed"), F.col(column))), F.lit(0))
    totals = per_session.join(exposed.withColumn("exposed", F.lit(True)), SESSION, "left").groupBy(*group).agg(
        F.sum("bids").alias("bids"),
        won("bids").alias("won_bids"),
        won("unpriced").alias("unpriced_bids"),
        (won("value").cast("double") + won("long_value")).alias("won_value"),
        F.sum("clicks").alias("clicks"),
        F.sum("registrations").alias("registrations"),
    )
    cost = lambda events: F.when(F.col(events) > 0, F.col("won_value") / F.col(events))
    return totals.withColumns({"cost_per_click": cost("clicks"), "cost_per_registration": cost("registrations")})


def source_audience_overlap(customers: DataFrame) -> DataFrame:
    """How many people each pair of traffic sources has in common, and how many each reaches.

    People are first counted by the set of sources that reach them, so pairs
    are formed once per distinct set and not once per person.
    """
    known = F.col("idcard").isNotNull() & ~F.col("idcard").isin("", UNKNOWN_IDCARD)
    reached = customers.where(known & F.col("sources").isNotNull()).groupBy("idcard").agg(
        F.sort_array(F.collect_set("sources")).alias("reached")
    )
    sets = reached.groupBy("reached").agg(count_rows().alias("people"))
    each = sets.select(F.explode("reached").alias("source"), "people").groupBy("source").agg(F.sum("people").alias("people"))
    first = sets.select("reached", "people", F.posexplode("reached").alias("place", "source_a"))
    later = F.slice("reached", F.col("place") + 2, F.size("reached"))
    shared = first.select("source_a", F.explode(later).alias("source_b"), "people").groupBy("source_a", "source_b").agg(
        F.sum("people").alias("shared_people")
    )
    return (
        shared.join(each.select(F.col("source").alias("source_a"), F.col("people").alias("people_a")), "source_a")
        .join(each.select(F.col("source").alias("source_b"), F.col("people").alias("people_b")), "source_b")
        .select("source_a", "source_b", "people_a", "people_b", "shared_people")
    )


def exposure_frequency_response(log: DataFrame) -> DataFrame:
    """The chance that a device clicks on a day, by how many ads it saw that day.

    Rows without a device, or with the placeholder device, are left out.
    """
    seen = log.where(F.col(STATUS).isin(STAGE_EXPOSURE, STAGE_CLICK) & (F.col("device_num") != PLACEHOLDER_DEVICE))
    device_days = seen.groupBy("device_num", DAY).agg(
        F.count_if(F.col(STATUS) == STAGE_EXPOSURE).alias("exposures"),
        F.count_if(F.col(STATUS) == STAGE_CLICK).alias("clicks"),
    )
    counted = device_days.groupBy("exposures").agg(
        count_rows().alias("device_days"),
        F.count_if(F.col("clicks") > 0).alias("clicking_device_days"),
        F.sum("clicks").alias("clicks"),
    )
    return counted.withColumn("click_chance", F.col("clicking_device_days") / F.col("device_days"))
