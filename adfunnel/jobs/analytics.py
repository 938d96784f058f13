"""Analytical jobs: profile merge, identity graph, clustering and propensity models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.jobs import inputs
from adfunnel.jobs.inputs import CUSTOMER_DETAIL_SQL
from adfunnel.model import PLACEHOLDER_DEVICE, UNKNOWN_IDCARD
from adfunnel.operators.components import connected_components
from adfunnel.plans import detail, models, profiles
from adfunnel.session import new_run_dir

# Sessions of log days up to this day train the models; later ones are scored.
TRAIN_UNTIL_DAY = "20260321"


def customer_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customer history, then the log's customer detail, into a stored
    one-row-per-person profile table, and return the table."""
    store = new_run_dir(spark, "profiles")
    log = inputs.session_log(spark, data_dir)
    profiles.merge_customer_days(spark, inputs.customer_history(spark, data_dir), store)
    profiles.merge_customer_days(spark, detail.customer_detail(log), store)
    return profiles.read_profiles(spark, store)


def identity_graph(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ('d:' device, 'p:' person) and device-person edges of customer detail."""
    dev = F.when(F.col("device_num").isNotNull() & (F.col("device_num") != PLACEHOLDER_DEVICE),
                 F.concat(F.lit("d:"), F.col("device_num")))
    per = F.when(F.col("idcard").isNotNull() & ~F.col("idcard").isin("", UNKNOWN_IDCARD),
                 F.concat(F.lit("p:"), F.col("idcard")))
    pairs = customers.select(dev.alias("d"), per.alias("p"))
    nodes = pairs.select(F.col("d").alias("node")).unionByName(pairs.select(F.col("p").alias("node"))).where(
        F.col("node").isNotNull()
    ).distinct()
    edges = pairs.where(F.col("d").isNotNull() & F.col("p").isNotNull()).select(
        F.col("d").alias("u"), F.col("p").alias("v")
    ).distinct()
    return nodes, edges


def device_person_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity graph: devices and personal ids that co-occur in customer detail,
    each labelled with its connected group (the least node id in it)."""
    nodes, edges = identity_graph(inputs.customers(spark, data_dir))
    return connected_components(nodes, edges)


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means groups of customer locations with their centres and sizes."""
    return models.geo_clusters(inputs.customers(spark, data_dir))


def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click model on early sessions' exposures, save it, and score later sessions."""
    feats = models.click_features(inputs.session_log(spark, data_dir))
    path = f"{new_run_dir(spark, 'models')}/click_propensity"
    return models.fit_and_score(
        feats, ["sources", "channels", "device_type"], ["log_exposures"], TRAIN_UNTIL_DAY, path, "p_click"
    )


def registration_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a registration model on early clicking sessions (source, channel,
    device, customer profile), save it, and score later clicking sessions."""
    feats = models.register_features(inputs.session_log(spark, data_dir), inputs.customers(spark, data_dir))
    path = f"{new_run_dir(spark, 'models')}/registration_propensity"
    return models.fit_and_score(
        feats, ["sources", "channels", "device_type", "age_range", "gender"], ["log_clicks", "log_customer_rows"],
        TRAIN_UNTIL_DAY, path, "p_register",
    )


# Reference SQL (DuckDB) for the merged profile.
PROFILE_SQL = f"""
SELECT idcard, min(bdp_day) AS first_day, max(bdp_day) AS last_day, count(DISTINCT bdp_day) AS days_seen,
       count(*) AS event_count, count(DISTINCT release_session) AS session_count
FROM ({CUSTOMER_DETAIL_SQL}) d WHERE idcard IS NOT NULL GROUP BY idcard
"""

