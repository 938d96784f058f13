"""Daily marts over the detail tables.

Every mart groups by ``bdp_day`` plus its dimensions, so one plan serves one
day or a whole backfill range.  The "cubes" are finest-grain ``groupBy``s
with no subtotal rows.  NULL is a group value, strings compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.age_band import age_band
from adfunnel.model import (
    CLICK_CUBE_DIMS,
    CUSTOMER_CUBE_DIMS,
    CUSTOMER_SOURCES_DIMS,
    DAY,
    EXPOSURE_SOURCES_DIMS,
    REGISTER_USERS_DIMS,
)
from adfunnel.operators.metrics import count_distinct_non_null, count_non_null, count_rows, share_of_day
from adfunnel.operators.profile_join import profile_cube_counts


def with_age_range(customers: DataFrame) -> DataFrame:
    """Customer rows with ``age_range``, the band of ``age`` ('' when none)."""
    return customers.withColumn("age_range", age_band("age"))


def customer_sources(customers: DataFrame) -> DataFrame:
    """Distinct people (non-NULL ``idcard``) and events per source, channel, device, day."""
    return customers.groupBy(*CUSTOMER_SOURCES_DIMS, DAY).agg(
        count_distinct_non_null("idcard").alias("user_count"),
        count_rows().alias("total_count"),
    ).select(*CUSTOMER_SOURCES_DIMS, "user_count", "total_count", DAY)


def customer_cube(customers: DataFrame) -> DataFrame:
    """Customer events at the finest grain of six dimensions per day.

    ``age_range_count`` counts non-NULL bands, which is every row, so it
    equals ``total_count``; both are kept as the published table has them.
    """
    return with_age_range(customers).groupBy(*CUSTOMER_CUBE_DIMS, DAY).agg(
        count_non_null("age_range").alias("age_range_count"),
        count_rows().alias("total_count"),
    ).select(*CUSTOMER_CUBE_DIMS, "age_range_count", "total_count", DAY)


def exposure_sources(exposures: DataFrame) -> DataFrame:
    """Exposures and their share of the day per source, channel and device type."""
    counts = exposures.groupBy(*EXPOSURE_SOURCES_DIMS, DAY).agg(count_rows().alias("exposure_count"))
    return counts.select(
        *EXPOSURE_SOURCES_DIMS,
        "exposure_count",
        share_of_day("exposure_count").alias("exposure_share"),
        DAY,
    )


# Customer columns the profile-joined marts need, besides session and day.
PROFILE_INDEX_DIMS = ("age_range", "gender", "area_code", "aid")


def profile_index(customers: DataFrame) -> DataFrame:
    """Customer rows collapsed to counts ``n`` per (session, age band, gender,
    area, ad, day): everything the profile-joined marts read, at a fraction of
    the size of customer detail.  Stored partitioned by day, it lets a daily
    run join against every day's customers without re-reading them."""
    return (
        with_age_range(customers)
        .where(F.col("release_session").isNotNull())
        .groupBy("release_session", *PROFILE_INDEX_DIMS, DAY)
        .agg(count_rows().alias("n"))
    )


def exposure_cube(exposures: DataFrame, customers: DataFrame, weight: str | None = None) -> DataFrame:
    """Exposures paired with customer rows of their session, per six dimensions and day.

    Source, channel, device and day come from the exposure; age band, gender
    and area from the customer row.  The share divides by the day's exposures
    before pairing, so a day's shares need not sum to 1.  With ``weight``,
    ``customers`` is a profile index whose ``weight`` column counts rows.
    """
    event_dims = ["sources", "channels", "device_type", DAY]
    profile_dims = ["age_range", "gender", "area_code"]
    prof = customers if weight is not None else with_age_range(customers)
    pairs = profile_cube_counts(
        exposures.select("release_session", *event_dims),
        prof.select("release_session", *profile_dims, *([weight] if weight else [])),
        event_dims,
        profile_dims,
        "exposure_count",
        customer_weight=weight,
    )
    totals = exposures.groupBy(DAY).agg(count_rows().alias("_day_exposures"))
    # One total a day: joining them in place leaves the far more numerous pairs where they are.
    return pairs.join(F.broadcast(totals), DAY, "inner").select(
        *CUSTOMER_CUBE_DIMS,
        "exposure_count",
        share_of_day("exposure_count", F.col("_day_exposures")).alias("exposure_share"),
        DAY,
    )


def register_users(registrations: DataFrame) -> DataFrame:
    """Registration events (not distinct users) per device type, source, channel and day."""
    return registrations.groupBy(*REGISTER_USERS_DIMS, DAY).agg(
        count_rows().alias("register_count")
    ).select(*REGISTER_USERS_DIMS, "register_count", DAY)


def click_cube(clicks: DataFrame, customers: DataFrame, weight: str | None = None) -> DataFrame:
    """Clicks paired with customer rows of their session, per source, channel,
    age band, ad and day.  Clicks without a customer row are not counted.
    With ``weight``, ``customers`` is a profile index (see ``exposure_cube``)."""
    event_dims = ["sources", "channels", DAY]
    profile_dims = ["age_range", "aid"]
    prof = customers if weight is not None else with_age_range(customers)
    pairs = profile_cube_counts(
        clicks.select("release_session", *event_dims),
        prof.select("release_session", *profile_dims, *([weight] if weight else [])),
        event_dims,
        profile_dims,
        "click_count",
        customer_weight=weight,
    )
    return pairs.select(*CLICK_CUBE_DIMS, "click_count", DAY)
